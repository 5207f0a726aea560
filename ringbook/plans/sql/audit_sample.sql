-- uses: described_calls
SELECT uuid, site, language, (row_number() OVER (stratum ORDER BY sha256('audit|' || uuid)))::INT AS draw,
       count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM described_calls WHERE actual_call AND completed
WINDOW stratum AS (PARTITION BY site, language)
QUALIFY draw <= 20

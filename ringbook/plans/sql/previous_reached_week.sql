-- uses: described_calls
SELECT uuid, week,
       coalesce((SELECT max(r.week) FROM described_calls r WHERE r.phone = c.phone AND r.completed AND r.week < c.week),
                -1) AS previous_week
FROM described_calls c

SELECT pid, h[1:8] || '-' || h[9:12] || '-8' || h[13:15] || '-8' || h[16:18] || '-' || h[19:30] AS uuid
FROM (SELECT pid, sha256('2024-01-15|' || pid) AS h FROM patients)

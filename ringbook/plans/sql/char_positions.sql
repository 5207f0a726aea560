SELECT pid, pos::INT AS pos
FROM (SELECT pid, site, unnest(range(length(site))) AS pos FROM patients)
WHERE site[pos + 1] = '-'

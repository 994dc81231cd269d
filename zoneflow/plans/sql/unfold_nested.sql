SELECT record_id, neigh_name, district_id, district_name, entry.year, entry.pop, entry.rfd
FROM (SELECT *, unnest(info) AS entry FROM income_series)
WHERE entry IS NOT NULL

SELECT snapshot_folder, strptime(snapshot_folder[:10], '%Y_%m_%d')::DATE AS extract_date, count(*) AS row_count
FROM listings GROUP BY ALL

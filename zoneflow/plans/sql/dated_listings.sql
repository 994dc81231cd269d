-- Raw adverts with their extract date in place of the delivery details.
SELECT * EXCLUDE (snapshot_folder, landed_at), strptime(snapshot_folder[:10], '%Y_%m_%d')::DATE AS extract_date
FROM listings

-- uses: dated_listings
WITH cells AS (
    UNPIVOT (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date)) IS NULL FROM dated_listings)
    ON COLUMNS(* EXCLUDE (extract_date)) INTO NAME column_name VALUE is_missing
), profile AS (
    SELECT extract_date, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS null_count,
        bool_and(is_missing) AS is_absent
    FROM cells GROUP BY ALL
)
SELECT *,
    CASE WHEN is_absent <> lag(is_absent) OVER (PARTITION BY column_name ORDER BY extract_date)
         THEN if(is_absent, 'vanished', 'appeared') END AS drift
FROM profile

-- uses: first_landings
SELECT load_no, extract_date, count(*) AS rows_added,
    (sum(count(*)) OVER (PARTITION BY extract_date ORDER BY load_no))::BIGINT AS rows_after
FROM (
    SELECT extract_date,
        CASE WHEN first_landed < '2022-01-01' THEN 1 WHEN first_landed < '2022-07-01' THEN 2 ELSE 3 END AS load_no
    FROM first_landings
)
GROUP BY load_no, extract_date

-- uses: format_income
SELECT id_neighborhood, year, avg(rfd) AS rfd
FROM format_income
WHERE id_neighborhood IS NOT NULL AND year IS NOT NULL AND rfd IS NOT NULL
GROUP BY ALL

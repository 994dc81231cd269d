-- uses: format_income
SELECT id_neighborhood, avg(rfd) AS rfd FROM format_income GROUP BY ALL

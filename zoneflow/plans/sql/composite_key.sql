-- uses: format_income
SELECT *, concat(year, id_neighborhood) AS row_key FROM format_income

-- uses: format_income
SELECT * FROM format_income WHERE id_district <> '' AND id_neighborhood <> ''

-- uses: kpi_income_by_year
SELECT * FROM kpi_income_by_year

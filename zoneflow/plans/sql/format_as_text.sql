-- uses: kpi_income_by_year
SELECT printf('%04d', year) AS year, district, neighborhood, rfd::VARCHAR::DECIMAL(38, 4)::VARCHAR AS rfd
FROM kpi_income_by_year

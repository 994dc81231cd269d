-- uses: format_income
SELECT * FROM format_income

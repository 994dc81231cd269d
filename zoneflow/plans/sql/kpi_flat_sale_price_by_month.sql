-- uses: flat_sale_figures_by_month
SELECT * EXCLUDE (row_count, priced_rows) FROM flat_sale_figures_by_month

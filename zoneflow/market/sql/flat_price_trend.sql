-- uses: kpi_flat_sale_price_by_month
SELECT year, month, id_district, id_neighborhood, price,
    price / nullif(max(earlier_price) FILTER (months_back = 1), 0) AS month_ratio,
    price / nullif(max(earlier_price) FILTER (months_back = 12), 0) AS year_ratio,
    avg(earlier_price) FILTER (months_back BETWEEN 0 AND 2) AS moving_price
FROM (
    SELECT a.*, b.price AS earlier_price, (a.year - b.year) * 12 + a.month - b.month AS months_back
    FROM kpi_flat_sale_price_by_month a JOIN kpi_flat_sale_price_by_month b USING (id_district, id_neighborhood)
)
GROUP BY year, month, id_district, id_neighborhood, price

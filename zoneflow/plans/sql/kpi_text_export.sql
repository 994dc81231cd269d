-- uses: kpi_flat_sale_price_by_month
SELECT printf('%04d%02d%s%s', year, month, id_district, id_neighborhood) AS row_key,
    printf('%04d', year) AS year, printf('%02d', month) AS month, district, neighborhood,
    price::VARCHAR::DECIMAL(38, 2)::VARCHAR AS price
FROM kpi_flat_sale_price_by_month

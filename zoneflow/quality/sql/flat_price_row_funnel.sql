-- uses: dated_listings, format_listings, dim_neighborhood
WITH delivered AS (
    SELECT year(extract_date)::INT AS year, month(extract_date)::INT AS month,
        sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS copies FROM dated_listings GROUP BY ALL)
    GROUP BY ALL
), steps AS (
    SELECT year(extract_date)::INT AS year, month(extract_date)::INT AS month,
        operation = 'sale' AND property_type = 'flat' AS is_flat_sale,
        is_flat_sale AND id_district IS NOT NULL AND id_neighborhood IS NOT NULL AS is_matched,
        id_neighborhood IN (SELECT id_neighborhood FROM dim_neighborhood) AS has_name, price
    FROM format_listings
)
SELECT year, month, raw_rows, distinct_rows, count(*) AS formatted_rows,
    count(*) FILTER (is_flat_sale) AS flat_sale_rows, count(*) FILTER (is_matched) AS matched_rows,
    count(*) FILTER (is_matched AND has_name) AS named_rows,
    count(price) FILTER (is_matched AND has_name) AS priced_rows
FROM delivered JOIN steps USING (year, month)
GROUP BY ALL

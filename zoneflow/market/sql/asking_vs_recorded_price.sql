-- uses: format_listings, format_prices
WITH asking AS (
    SELECT year(extract_date)::INT AS year, id_neighborhood, count(*) AS row_count,
        sum(price) / sum(size) AS asking_eur_m2
    FROM format_listings
    WHERE id_neighborhood IS NOT NULL AND operation = 'sale' AND price > 0 AND size > 0
    GROUP BY ALL
), recorded AS (
    SELECT TRY_CAST(any_year AS INT) AS year, id_neighborhood, avg(total_eur_m2) AS recorded_eur_m2
    FROM format_prices
    WHERE id_neighborhood IS NOT NULL AND total_eur_m2 > 0 AND regexp_full_match(any_year, '[0-9]{4}')
    GROUP BY ALL
)
SELECT year, id_neighborhood, coalesce(row_count, 0) AS asking_rows, asking_eur_m2, recorded_eur_m2,
    asking_eur_m2 / recorded_eur_m2 AS asking_ratio
FROM asking FULL JOIN recorded USING (year, id_neighborhood)

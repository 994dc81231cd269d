-- uses: format_prices
SELECT year, id_district, count(*) AS neighborhoods, avg(premium) AS mean_premium, median(premium) AS median_premium,
    max(premium) AS highest_premium
FROM (
    SELECT TRY_CAST(any_year AS INT) AS year, id_district, id_neighborhood, avg(new_eur_m2 / used_eur_m2) AS premium
    FROM format_prices
    WHERE id_district IS NOT NULL AND id_neighborhood IS NOT NULL AND regexp_full_match(any_year, '[0-9]{4}')
      AND new_eur_m2 > 0 AND used_eur_m2 > 0
    GROUP BY ALL
)
GROUP BY ALL

-- uses: format_listings, district_links
WITH pairs AS (
    SELECT id_district, id_neighborhood, count(*) AS row_count, count(DISTINCT property_code) AS adverts,
        count(*) / sum(count(*)) OVER (PARTITION BY id_neighborhood) AS row_share
    FROM format_listings
    WHERE id_district IS NOT NULL AND id_neighborhood IS NOT NULL
    GROUP BY id_district, id_neighborhood
), parents AS (
    SELECT id_neighborhood, count(*) AS parent_count, min(id_district) AS listed_parent FROM district_links GROUP BY ALL
)
SELECT id_district, id_neighborhood, row_count, adverts, coalesce(parent_count, 0) AS parent_count, listed_parent,
    row_share
FROM pairs ANTI JOIN district_links USING (id_district, id_neighborhood) LEFT JOIN parents USING (id_neighborhood)

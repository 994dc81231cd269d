-- uses: current_adverts, same_home_clusters
SELECT id_neighborhood, count(*) AS homes, sum(adverts)::BIGINT AS adverts, avg(price) AS price
FROM (
    SELECT id_neighborhood, home_id, count(*) AS adverts, last(price ORDER BY last_seen, price) AS price
    FROM current_adverts JOIN same_home_clusters USING (property_code)
    WHERE id_neighborhood IS NOT NULL AND operation = 'sale' AND price > 1
    GROUP BY id_neighborhood, home_id
)
GROUP BY id_neighborhood

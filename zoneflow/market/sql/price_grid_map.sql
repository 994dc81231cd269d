-- uses: located_adverts
WITH cells AS (
    SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x, count(*) AS adverts,
        sum(price) AS price, sum(size) AS size
    FROM located_adverts
    WHERE operation = 'sale' AND price > 0 AND size > 0
    GROUP BY ALL
)
SELECT a.cell_y, a.cell_x, a.adverts, a.price / a.size AS eur_m2, sum(b.adverts)::BIGINT AS area_adverts,
    sum(b.price) / sum(b.size) AS area_eur_m2
FROM cells a JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
GROUP BY ALL

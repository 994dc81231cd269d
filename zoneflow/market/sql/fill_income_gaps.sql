-- uses: yearly_income
WITH known AS (
    SELECT * FROM yearly_income WHERE year BETWEEN 1900 AND 2100
), years AS (
    SELECT id_neighborhood, unnest(generate_series(min(year), max(year))) AS year FROM known GROUP BY id_neighborhood
)
SELECT y.id_neighborhood, y.year,
    if(a.year = b.year, a.rfd, a.rfd + (b.rfd - a.rfd) * (y.year - a.year) / (b.year - a.year)) AS rfd,
    a.year <> b.year AS is_filled
FROM years y
ASOF JOIN known a ON a.id_neighborhood = y.id_neighborhood AND y.year >= a.year
ASOF JOIN known b ON b.id_neighborhood = y.id_neighborhood AND y.year <= b.year

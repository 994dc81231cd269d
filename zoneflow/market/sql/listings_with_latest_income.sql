-- uses: format_listings, yearly_income
SELECT property_code, extract_date, l.id_neighborhood, price, i.year AS income_year, rfd,
    price / nullif(rfd, 0) AS price_per_rfd
FROM format_listings l
ASOF LEFT JOIN yearly_income i ON i.id_neighborhood = l.id_neighborhood AND year(extract_date) >= i.year

-- uses: dated_listings
SELECT extract_date, sum(copies)::BIGINT AS raw_rows, sum(variants)::BIGINT AS distinct_rows, count(*) AS adverts,
    count(*) FILTER (variants > 1) AS conflicting_adverts, count(*) FILTER (prices > 1) AS price_conflicts
FROM (
    SELECT extract_date, property_code, sum(copies) AS copies, count(*) AS variants, count(DISTINCT price) AS prices
    FROM (SELECT *, count(*) AS copies FROM dated_listings GROUP BY ALL)
    GROUP BY ALL
)
GROUP BY ALL

-- uses: daily_prices
WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY property_code ORDER BY extract_date) AS is_new
    FROM daily_prices WHERE price IS NOT NULL
), versions AS (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY property_code ORDER BY extract_date))::INT AS version_no
    FROM changes
)
SELECT property_code, version_no, price, min(extract_date) AS valid_from,
    lead(min(extract_date)) OVER (PARTITION BY property_code ORDER BY version_no) AS valid_to, count(*) AS date_count
FROM versions
GROUP BY property_code, version_no, price

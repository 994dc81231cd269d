-- uses: daily_prices
WITH steps AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT extract_date FROM daily_prices)
    QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT steps.*, property_code, price, true AS is_present
    FROM steps JOIN daily_prices ON daily_prices.extract_date = previous_date
), later AS (
    SELECT *, true AS is_present FROM steps JOIN daily_prices USING (extract_date)
)
SELECT extract_date, property_code, previous_date,
    CASE WHEN earlier.is_present IS NULL THEN 'added' WHEN later.is_present IS NULL THEN 'removed'
         WHEN earlier.price IS DISTINCT FROM later.price THEN 'repriced' END AS change_type,
    earlier.price AS old_price, later.price AS new_price
FROM earlier FULL JOIN later USING (extract_date, previous_date, property_code)
WHERE change_type IS NOT NULL

WITH RECURSIVE clues AS (
    SELECT property_code, 'photo ' || thumbnail AS clue FROM listings WHERE thumbnail <> ''
    UNION
    SELECT property_code, 'spot ' || latitude || ' ' || longitude || ' ' || size || ' ' || rooms
    FROM listings WHERE latitude <> 0 OR longitude <> 0
), links AS (
    SELECT DISTINCT a.property_code AS a, b.property_code AS b FROM clues a JOIN clues b USING (clue)
), reached AS (
    SELECT property_code, property_code AS other FROM listings
    UNION
    SELECT property_code, b FROM reached JOIN links ON a = other
)
SELECT property_code, min(other) AS home_id, count(*) AS advert_count FROM reached GROUP BY ALL

-- uses: current_adverts
WITH stays AS (
    SELECT id_district, operation, (last_seen - first_seen)::INT AS days,
        last_seen < (SELECT max(last_seen) FROM current_adverts) AS has_ended
    FROM current_adverts
    WHERE id_district IS NOT NULL AND operation IN ('sale', 'rent')
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY id_district, operation ORDER BY days DESC, has_ended) AS remaining
    FROM stays
), curve AS (
    SELECT *, product(if(has_ended, 1 - 1 / remaining, 1))
        OVER (PARTITION BY id_district, operation ORDER BY remaining DESC) AS still_up
    FROM queue
)
SELECT id_district, operation, count(*) AS adverts, count(*) FILTER (has_ended) AS ended_adverts,
    min(days) FILTER (still_up <= 0.5 + 1e-9) AS median_days,
    coalesce(min(still_up) FILTER (days < 90), 1) AS share_still_up
FROM curve
GROUP BY ALL

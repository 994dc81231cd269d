-- uses: format_income
WITH entries AS (
    SELECT year, id_district, id_neighborhood, avg(rfd) AS rfd, avg(pop) AS pop
    FROM format_income
    WHERE id_district IS NOT NULL AND id_neighborhood IS NOT NULL AND year IS NOT NULL AND rfd IS NOT NULL AND pop > 0
    GROUP BY ALL
), compared AS (
    SELECT *, pop * rfd / sum(pop * rfd) OVER overall AS income_share,
        sum(pop * rfd) OVER overall / sum(pop) OVER overall AS overall_rfd,
        sum(pop * rfd) OVER district / sum(pop) OVER district AS district_rfd
    FROM entries
    WHERE rfd > 0
    WINDOW overall AS (PARTITION BY year), district AS (PARTITION BY year, id_district)
)
SELECT year, count(*) AS neighborhoods, sum(pop) AS population, sum(income_share * ln(rfd / overall_rfd)) AS theil,
    sum(income_share * ln(district_rfd / overall_rfd)) AS between_districts,
    sum(income_share * ln(rfd / district_rfd)) AS within_districts
FROM compared
GROUP BY year

-- uses: format_income
SELECT year, id_district, count(*) AS neighborhoods, sum(pop) AS population, sum(rfd * pop) / sum(pop) AS weighted_rfd,
    avg(rfd) AS plain_rfd, min(rfd) AS lowest_rfd, max(rfd) AS highest_rfd
FROM (
    SELECT year, id_district, id_neighborhood, avg(rfd) AS rfd, avg(pop) AS pop
    FROM format_income
    WHERE id_district IS NOT NULL AND id_neighborhood IS NOT NULL AND year IS NOT NULL AND rfd IS NOT NULL AND pop > 0
    GROUP BY ALL
)
GROUP BY ALL

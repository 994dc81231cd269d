-- uses: join_facts_composite
SELECT year, id_neighborhood, rfd, total_eur_m2, coalesce(rfd / nullif(total_eur_m2, 0), 0) AS ratio
FROM join_facts_composite

-- uses: source_names, place_aliases
SELECT source_table, place_level, raw_name, count(*) AS row_count, count(*) / any_value(all_rows) AS row_share
FROM (
    SELECT source_table, side, unnest(['district', 'neighborhood']) AS place_level,
        unnest([district, neighborhood]) AS raw_name
    FROM source_names
) names
ANTI JOIN place_aliases a ON lookup_side = side AND a.place_level = names.place_level AND spelling = raw_name
JOIN (SELECT source_table, count(*) AS all_rows FROM source_names GROUP BY ALL) USING (source_table)
GROUP BY ALL

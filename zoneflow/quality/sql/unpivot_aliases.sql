-- uses: place_aliases
SELECT *, count(*) OVER (PARTITION BY lookup_side, place_level, spelling) AS id_count FROM place_aliases

-- uses: union_aligned
SELECT place_id, min_by(name, priority) AS name FROM union_aligned GROUP BY ALL

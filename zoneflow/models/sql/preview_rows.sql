-- uses: complete_features
SELECT * FROM complete_features ORDER BY id_neighborhood LIMIT 10

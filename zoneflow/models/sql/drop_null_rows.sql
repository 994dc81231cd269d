-- uses: complete_features
SELECT * FROM complete_features

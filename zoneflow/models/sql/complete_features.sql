-- uses: model_feature_table
SELECT * FROM model_feature_table WHERE price IS NOT NULL AND rfd IS NOT NULL

-- uses: engineer_features
SELECT * FROM engineer_features

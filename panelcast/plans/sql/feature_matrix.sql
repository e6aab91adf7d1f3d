-- uses: feature_values
SELECT player_id, season, week, position, if(season < 2024, 'train', 'holdout') AS split,
    list(coalesce(value, 0) ORDER BY place) AS features, label
FROM feature_values
WHERE season <= 2024
GROUP BY ALL

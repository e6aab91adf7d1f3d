-- uses: importance_weights
SELECT *,
    row_number() OVER (
        PARTITION BY season, position ORDER BY round(importance, 8) DESC, feature
    )::INTEGER AS importance_rank
FROM (
    SELECT holdout_season AS season, position, feature, avg(importance) AS importance
    FROM importance_weights GROUP BY ALL
)

-- uses: scored_forecasts, weekly_source
WITH errors AS (
    SELECT season, position, model, count(*) AS n, avg(abs(predicted - actual)) AS mean_error,
        sum((predicted - actual) ^ 2) AS sse, var_pop(actual) * count(*) AS sst,
        min(actual) = max(actual) AS flat
    FROM scored_forecasts GROUP BY ALL
), with_history AS (
    SELECT *, (
        SELECT avg(fantasy_points_ppr) FROM weekly_source w
        WHERE w.position = e.position AND w.season < e.season) AS train_mean
    FROM errors e
)
SELECT season, position, model, n, round(mean_error, 4) AS mae, round(sqrt(sse / n), 4) AS rmse,
    round(CASE WHEN n = 1 THEN NULL WHEN flat THEN if(sse = 0, 1, 0) ELSE 1 - sse / sst END, 4)
        AS r2,
    round(if(train_mean > 0, mean_error / train_mean, 0), 4) AS relative_mae
FROM with_history

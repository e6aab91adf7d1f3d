-- uses: scored_forecasts, lookback_forecasts
SELECT season, f.position, model, lookback, count(*) AS n,
    avg(abs(predicted - actual)) AS model_mae, avg(abs(forecast - actual)) AS baseline_mae,
    100 * (baseline_mae - model_mae) / nullif(baseline_mae, 0) AS lift_pct
FROM scored_forecasts f JOIN lookback_forecasts USING (player_id, season, week)
WHERE forecast IS NOT NULL
GROUP BY season, f.position, model, lookback

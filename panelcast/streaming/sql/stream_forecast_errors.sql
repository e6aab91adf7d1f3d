-- uses: weekly_source
SELECT season, week, f.position, model, count(*) AS n,
    avg(abs(predicted - fantasy_points_ppr)) AS mae, avg(predicted - fantasy_points_ppr) AS bias
FROM past_forecasts f JOIN weekly_source USING (player_id, season, week)
WHERE isfinite(predicted) AND fantasy_points_ppr IS NOT NULL
GROUP BY ALL

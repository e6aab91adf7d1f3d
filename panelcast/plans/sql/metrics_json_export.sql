-- uses: regression_metrics
SELECT season, position, model, metric, metric_value
FROM regression_metrics UNPIVOT (metric_value FOR metric IN (mae, rmse, r2, relative_mae))
WHERE position IN ('QB', 'RB', 'WR', 'TE')

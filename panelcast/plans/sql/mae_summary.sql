-- uses: metrics_table
SELECT run_id, model, model_order,
    max(mae) FILTER (position = 'QB') AS qb,
    max(mae) FILTER (position = 'RB') AS rb,
    max(mae) FILTER (position = 'WR') AS wr,
    max(mae) FILTER (position = 'TE') AS te
FROM (
    SELECT run_id, unnest(['Ridge', 'KNN', 'Decision Tree', 'Random Forest']) AS model,
        unnest([1, 2, 3, 4]) AS model_order
    FROM past_runs
)
LEFT JOIN metrics_table USING (run_id, model)
GROUP BY ALL

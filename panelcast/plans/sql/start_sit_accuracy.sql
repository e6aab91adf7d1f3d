-- uses: scored_forecasts
WITH sizes AS (
    SELECT season, week, position, model, count(*) AS n FROM scored_forecasts GROUP BY ALL
), pairs AS (
    SELECT season, week, position, model, better.predicted AS picked, worse.predicted AS other
    FROM scored_forecasts better JOIN scored_forecasts worse USING (season, week, position, model)
    WHERE better.actual > worse.actual
)
SELECT season, week, position, model, n,
    count(picked) AS n_pairs,
    count(*) FILTER (picked > other) AS n_right,
    count(*) FILTER (picked = other) AS n_tied,
    (n_right + n_tied / 2) / nullif(n_pairs, 0) AS accuracy
FROM sizes LEFT JOIN pairs USING (season, week, position, model)
GROUP BY season, week, position, model, n

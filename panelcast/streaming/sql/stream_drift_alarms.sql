-- uses: scored_forecasts
WITH RECURSIVE weeks AS (
    SELECT position, model, season, week, count(*) AS n, avg(predicted - actual) AS bias,
        row_number() OVER (PARTITION BY position, model ORDER BY season, week) AS step
    FROM scored_forecasts
    GROUP BY position, model, season, week
), chart AS (
    SELECT DISTINCT position, model, 0::BIGINT AS step, []::DOUBLE[] AS baseline,
        0::DOUBLE AS z, 0::DOUBLE AS sum_up, 0::DOUBLE AS sum_down, NULL::VARCHAR AS alarm
    FROM weeks
    UNION ALL
    SELECT position, model, step, if(greatest(up, down) > 4, [], list_append(baseline, bias)),
        score, up, down, CASE WHEN up > 4 THEN 'up' WHEN down > 4 THEN 'down' END
    FROM (
        SELECT weeks.*, baseline,
            if(len(baseline) >= 8 AND list_stddev_samp(baseline) >= 1e-9,
                (bias - list_avg(baseline)) / list_stddev_samp(baseline), 0) AS score,
            greatest(0, if(alarm IS NULL, sum_up, 0) + score - 0.5) AS up,
            greatest(0, if(alarm IS NULL, sum_down, 0) - score - 0.5) AS down
        FROM chart JOIN weeks USING (position, model)
        WHERE weeks.step = chart.step + 1)
)
SELECT position, model, season, week, n, bias, z, sum_up, sum_down, alarm
FROM weeks JOIN chart USING (position, model, step)

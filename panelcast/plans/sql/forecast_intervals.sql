WITH usable AS (
    SELECT player_id, season, week, position, model,
        if(isfinite(actual), actual, NULL) AS actual, predicted
    FROM past_forecasts
    WHERE isfinite(predicted)
), widths AS (
    SELECT now.position, now.model, now.season, now.week,
        count(earlier.actual) AS n_calibration,
        list_sort(list(abs(earlier.predicted - earlier.actual)))[(19 * n_calibration + 38) // 20]
            AS half_width
    FROM (SELECT DISTINCT position, model, season, week FROM usable) now
    LEFT JOIN usable earlier
        ON earlier.position = now.position AND earlier.model = now.model
        AND (earlier.season, earlier.week) < (now.season, now.week)
    GROUP BY now.position, now.model, now.season, now.week
)
SELECT usable.*, n_calibration, half_width,
    predicted - half_width AS interval_low,
    predicted + half_width AS interval_high,
    abs(predicted - actual) <= half_width AS covered
FROM usable JOIN widths USING (position, model, season, week)

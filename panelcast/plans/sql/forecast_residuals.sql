SELECT *, predicted - actual AS residual, abs(predicted - actual) AS abs_error
FROM (
    SELECT * REPLACE (
        if(isfinite(actual), actual, NULL) AS actual,
        if(isfinite(predicted), predicted, NULL) AS predicted
    )
    FROM past_forecasts
)
WHERE position IN ('RB', 'WR') AND model IN ('Ridge', 'KNN', 'Decision Tree', 'Random Forest')

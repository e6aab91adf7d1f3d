SELECT * REPLACE (
    nullif(player_id, '') AS player_id,
    nullif(player_name, '') AS player_name,
    nullif(position, '') AS position,
    nullif(model, '') AS model,
    if(isfinite(actual), actual, NULL) AS actual,
    if(isfinite(predicted), predicted, NULL) AS predicted
)
FROM past_forecasts

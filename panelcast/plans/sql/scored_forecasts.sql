SELECT * FROM past_forecasts WHERE isfinite(actual) AND isfinite(predicted)

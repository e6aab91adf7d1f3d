-- uses: filled_points, rolling_points, season_to_date_features
SELECT * REPLACE (coalesce(forecast, median(forecast) OVER (PARTITION BY lookback)) AS forecast)
FROM (
    SELECT player_id, season, week, position, points,
        unnest(['1 Game', '3 Games', '5 Games', 'Season Avg']) AS lookback,
        unnest([1, 2, 3, 4]) AS lookback_order,
        unnest([rolling_avg_pts_1, rolling_avg_pts_3, rolling_avg_pts_5, season_avg_pts])
            AS forecast
    FROM filled_points
    JOIN rolling_points USING (player_id, season, week)
    JOIN season_to_date_features USING (player_id, season, week)
)

-- uses: player_weeks_before_cutoff, rolling_points, season_to_date_features
WITH stored AS (
    SELECT player_id, season, week, [
        avg(points) OVER (career ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING),
        avg(points) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        avg(points) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        avg(points) OVER (
            PARTITION BY player_id, season ORDER BY week
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ] AS earlier
    FROM player_weeks_before_cutoff
    WINDOW career AS (PARTITION BY player_id ORDER BY season, week)
)
SELECT player_id, season, week, if(earlier IS NULL, 'inserted', 'updated') AS outcome,
    rolling_avg_pts_1, rolling_avg_pts_3, rolling_avg_pts_5, season_avg_pts
FROM rolling_points
JOIN season_to_date_features USING (player_id, season, week)
LEFT JOIN stored USING (player_id, season, week)
WHERE earlier IS NULL OR list_bool_or([
    abs(pair[1] - pair[2]) > 1e-9 OR (pair[1] IS NULL) != (pair[2] IS NULL)
    FOR pair IN list_zip(
        earlier, [rolling_avg_pts_1, rolling_avg_pts_3, rolling_avg_pts_5, season_avg_pts])
])

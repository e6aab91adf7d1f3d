-- uses: weekly_source
SELECT player_id, count(*) OVER career AS games, season AS last_season, week AS last_week,
    fantasy_points_ppr AS avg_pts_1,
    avg(fantasy_points_ppr) OVER (career ROWS 2 PRECEDING) AS avg_pts_3,
    avg(fantasy_points_ppr) OVER (career ROWS 4 PRECEDING) AS avg_pts_5,
    avg(fantasy_points_ppr) OVER (PARTITION BY player_id, season) AS season_avg_pts
FROM weekly_source
WINDOW career AS (PARTITION BY player_id ORDER BY season, week)
QUALIFY lead(week) OVER career IS NULL

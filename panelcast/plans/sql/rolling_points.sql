-- uses: weekly_source
SELECT player_id, season, week,
    avg(fantasy_points_ppr) OVER (career ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING)
        AS rolling_avg_pts_1,
    avg(fantasy_points_ppr) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
        AS rolling_avg_pts_3,
    avg(fantasy_points_ppr) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
        AS rolling_avg_pts_5
FROM weekly_source
WINDOW career AS (PARTITION BY player_id ORDER BY season, week)

-- uses: weekly_source
SELECT player_id, season, week, position,
    coalesce(fantasy_points_ppr, median(fantasy_points_ppr) OVER ()) AS points
FROM weekly_source
QUALIFY points IS NOT NULL

SELECT player_id, season, week, stat_id,
    if(isfinite(fantasy_points_ppr), fantasy_points_ppr, NULL) AS points
FROM weekly_stats
WHERE season BETWEEN 2010 AND 2025 AND player_id IS NOT NULL
    AND position IN ('QB', 'RB', 'WR', 'TE')
    AND updated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY player_id, season, week ORDER BY updated_at DESC, stat_id DESC) = 1

SELECT * REPLACE (
    if(isfinite(completions), completions, NULL) AS completions,
    if(isfinite(attempts), attempts, NULL) AS attempts,
    if(isfinite(passing_yards), passing_yards, NULL) AS passing_yards,
    if(isfinite(passing_tds), passing_tds, NULL) AS passing_tds,
    if(isfinite(interceptions), interceptions, NULL) AS interceptions,
    if(isfinite(carries), carries, NULL) AS carries,
    if(isfinite(rushing_yards), rushing_yards, NULL) AS rushing_yards,
    if(isfinite(rushing_tds), rushing_tds, NULL) AS rushing_tds,
    if(isfinite(targets), targets, NULL) AS targets,
    if(isfinite(receptions), receptions, NULL) AS receptions,
    if(isfinite(receiving_yards), receiving_yards, NULL) AS receiving_yards,
    if(isfinite(receiving_tds), receiving_tds, NULL) AS receiving_tds,
    if(isfinite(fumbles_lost), fumbles_lost, NULL) AS fumbles_lost,
    if(isfinite(two_pt_conversions), two_pt_conversions, NULL) AS two_pt_conversions,
    if(isfinite(target_share), target_share, NULL) AS target_share,
    if(isfinite(snap_pct), snap_pct, NULL) AS snap_pct,
    if(isfinite(fantasy_points_ppr), fantasy_points_ppr, NULL) AS fantasy_points_ppr
)
FROM weekly_stats
WHERE season BETWEEN 2010 AND 2025 AND player_id IS NOT NULL
    AND position IN ('QB', 'RB', 'WR', 'TE')
QUALIFY row_number() OVER (
    PARTITION BY player_id, season, week ORDER BY updated_at DESC, stat_id DESC) = 1

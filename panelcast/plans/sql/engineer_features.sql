-- uses: unfilled_features
SELECT player_id, player_name, position, recent_team, opponent_team, season, week,
    coalesce(fantasy_points_ppr, median(fantasy_points_ppr) OVER ()) AS fantasy_points_ppr,
    coalesce(rolling_avg_pts_1, median(rolling_avg_pts_1) OVER ()) AS rolling_avg_pts_1,
    coalesce(rolling_avg_pts_3, median(rolling_avg_pts_3) OVER ()) AS rolling_avg_pts_3,
    coalesce(rolling_avg_pts_5, median(rolling_avg_pts_5) OVER ()) AS rolling_avg_pts_5,
    coalesce(season_avg_pts, median(season_avg_pts) OVER ()) AS season_avg_pts,
    coalesce(opp_def_fp_roll4, median(opp_def_fp_roll4) OVER ()) AS opp_def_fp_roll4,
    coalesce(implied_team_total, median(implied_team_total) OVER ()) AS implied_team_total,
    coalesce(vegas_total, median(vegas_total) OVER ()) AS vegas_total,
    coalesce(home, median(home) OVER ()) AS home,
    coalesce(snap_pct, median(snap_pct) OVER ()) AS snap_pct,
    coalesce(injury_encoded, median(injury_encoded) OVER ()) AS injury_encoded,
    coalesce(passing_yards_roll3, median(passing_yards_roll3) OVER ()) AS passing_yards_roll3,
    coalesce(completion_pct_roll3, median(completion_pct_roll3) OVER ()) AS completion_pct_roll3,
    coalesce(ypa_roll3, median(ypa_roll3) OVER ()) AS ypa_roll3,
    coalesce(comp_pct_season_avg, median(comp_pct_season_avg) OVER ()) AS comp_pct_season_avg,
    coalesce(attempts_season_avg, median(attempts_season_avg) OVER ()) AS attempts_season_avg,
    coalesce(td_rate, median(td_rate) OVER ()) AS td_rate,
    coalesce(int_rate, median(int_rate) OVER ()) AS int_rate,
    coalesce(scramble_threat, median(scramble_threat) OVER ()) AS scramble_threat,
    coalesce(rushing_yards_roll3, median(rushing_yards_roll3) OVER ()) AS rushing_yards_roll3,
    coalesce(carries_roll3, median(carries_roll3) OVER ()) AS carries_roll3,
    coalesce(rec_yards_roll3, median(rec_yards_roll3) OVER ()) AS rec_yards_roll3,
    coalesce(receptions_roll3, median(receptions_roll3) OVER ()) AS receptions_roll3,
    coalesce(targets_roll3, median(targets_roll3) OVER ()) AS targets_roll3,
    coalesce(target_share_roll3, median(target_share_roll3) OVER ()) AS target_share_roll3
FROM unfilled_features u
QUALIFY count(u.fantasy_points_ppr) OVER () > 0

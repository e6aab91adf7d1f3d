-- uses: weekly_source, schedule_join, defense_join, injury_join
-- uses: rolling_points, season_to_date_features, rolling_volume, rolling_efficiency
SELECT player_id, player_name, w.position, w.recent_team, g.opponent_team, season, week,
    fantasy_points_ppr, rolling_avg_pts_1, rolling_avg_pts_3, rolling_avg_pts_5, season_avg_pts,
    opp_def_fp_roll4, implied_team_total, vegas_total,
    home::DOUBLE AS home,
    coalesce(snap_pct, 0) AS snap_pct,
    injury_encoded::DOUBLE AS injury_encoded,
    passing_yards_roll3, completion_pct_roll3, ypa_roll3, comp_pct_season_avg, attempts_season_avg,
    td_rate, int_rate, scramble_threat, rushing_yards_roll3, carries_roll3, rec_yards_roll3,
    receptions_roll3, targets_roll3, target_share_roll3
FROM weekly_source w
JOIN schedule_join g USING (player_id, season, week)
JOIN defense_join USING (player_id, season, week)
JOIN injury_join USING (player_id, season, week)
JOIN rolling_points USING (player_id, season, week)
JOIN season_to_date_features USING (player_id, season, week)
JOIN rolling_volume USING (player_id, season, week)
JOIN rolling_efficiency USING (player_id, season, week)

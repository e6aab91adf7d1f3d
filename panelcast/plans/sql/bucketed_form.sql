-- uses: unfilled_features
SELECT player_id, season, week,
    rolling_avg_pts_1, rolling_avg_pts_3, rolling_avg_pts_5, season_avg_pts,
    injury_encoded::INTEGER AS injury_encoded,
    passing_yards_roll3, completion_pct_roll3, ypa_roll3, comp_pct_season_avg, attempts_season_avg,
    td_rate, int_rate, scramble_threat,
    rushing_yards_roll3, carries_roll3, rec_yards_roll3, receptions_roll3,
    targets_roll3, target_share_roll3
FROM unfilled_features

-- uses: unfilled_features
WITH training AS (SELECT * FROM unfilled_features WHERE season < 2024)
SELECT player_id, player_name, position, recent_team, opponent_team, season, week,
    fantasy_points_ppr,
    coalesce(rolling_avg_pts_1, (SELECT median(rolling_avg_pts_1) FROM training))
        AS rolling_avg_pts_1,
    coalesce(rolling_avg_pts_3, (SELECT median(rolling_avg_pts_3) FROM training))
        AS rolling_avg_pts_3,
    coalesce(rolling_avg_pts_5, (SELECT median(rolling_avg_pts_5) FROM training))
        AS rolling_avg_pts_5,
    coalesce(season_avg_pts, (SELECT median(season_avg_pts) FROM training))
        AS season_avg_pts,
    coalesce(opp_def_fp_roll4, (SELECT median(opp_def_fp_roll4) FROM training))
        AS opp_def_fp_roll4,
    coalesce(implied_team_total, (SELECT median(implied_team_total) FROM training))
        AS implied_team_total,
    coalesce(vegas_total, (SELECT median(vegas_total) FROM training))
        AS vegas_total,
    coalesce(home, (SELECT median(home) FROM training))
        AS home,
    coalesce(snap_pct, (SELECT median(snap_pct) FROM training))
        AS snap_pct,
    coalesce(injury_encoded, (SELECT median(injury_encoded) FROM training))
        AS injury_encoded,
    coalesce(passing_yards_roll3, (SELECT median(passing_yards_roll3) FROM training))
        AS passing_yards_roll3,
    coalesce(completion_pct_roll3, (SELECT median(completion_pct_roll3) FROM training))
        AS completion_pct_roll3,
    coalesce(ypa_roll3, (SELECT median(ypa_roll3) FROM training))
        AS ypa_roll3,
    coalesce(comp_pct_season_avg, (SELECT median(comp_pct_season_avg) FROM training))
        AS comp_pct_season_avg,
    coalesce(attempts_season_avg, (SELECT median(attempts_season_avg) FROM training))
        AS attempts_season_avg,
    coalesce(td_rate, (SELECT median(td_rate) FROM training))
        AS td_rate,
    coalesce(int_rate, (SELECT median(int_rate) FROM training))
        AS int_rate,
    coalesce(scramble_threat, (SELECT median(scramble_threat) FROM training))
        AS scramble_threat,
    coalesce(rushing_yards_roll3, (SELECT median(rushing_yards_roll3) FROM training))
        AS rushing_yards_roll3,
    coalesce(carries_roll3, (SELECT median(carries_roll3) FROM training))
        AS carries_roll3,
    coalesce(rec_yards_roll3, (SELECT median(rec_yards_roll3) FROM training))
        AS rec_yards_roll3,
    coalesce(receptions_roll3, (SELECT median(receptions_roll3) FROM training))
        AS receptions_roll3,
    coalesce(targets_roll3, (SELECT median(targets_roll3) FROM training))
        AS targets_roll3,
    coalesce(target_share_roll3, (SELECT median(target_share_roll3) FROM training))
        AS target_share_roll3
FROM unfilled_features
WHERE fantasy_points_ppr IS NOT NULL

-- uses: feature_values
WITH given AS (
    SELECT *, coalesce(value, 0) AS x FROM feature_values WHERE season <= 2024
), scalers AS (
    SELECT position, feature, if(min(x) = max(x), min(x), avg(x)) AS m,
        if(min(x) = max(x), 1, stddev_pop(x)) AS s
    FROM given WHERE season < 2024 GROUP BY ALL
)
SELECT player_id, season, week, position, if(season < 2024, 'train', 'holdout') AS split,
    max((x - m) / s) FILTER (feature = 'rolling_avg_pts_1') AS rolling_avg_pts_1,
    max((x - m) / s) FILTER (feature = 'rolling_avg_pts_3') AS rolling_avg_pts_3,
    max((x - m) / s) FILTER (feature = 'rolling_avg_pts_5') AS rolling_avg_pts_5,
    max((x - m) / s) FILTER (feature = 'season_avg_pts') AS season_avg_pts,
    max((x - m) / s) FILTER (feature = 'opp_def_fp_roll4') AS opp_def_fp_roll4,
    max((x - m) / s) FILTER (feature = 'implied_team_total') AS implied_team_total,
    max((x - m) / s) FILTER (feature = 'vegas_total') AS vegas_total,
    max((x - m) / s) FILTER (feature = 'home') AS home,
    max((x - m) / s) FILTER (feature = 'snap_pct') AS snap_pct,
    max((x - m) / s) FILTER (feature = 'injury_encoded') AS injury_encoded,
    max((x - m) / s) FILTER (feature = 'passing_yards_roll3') AS passing_yards_roll3,
    max((x - m) / s) FILTER (feature = 'completion_pct_roll3') AS completion_pct_roll3,
    max((x - m) / s) FILTER (feature = 'ypa_roll3') AS ypa_roll3,
    max((x - m) / s) FILTER (feature = 'comp_pct_season_avg') AS comp_pct_season_avg,
    max((x - m) / s) FILTER (feature = 'attempts_season_avg') AS attempts_season_avg,
    max((x - m) / s) FILTER (feature = 'td_rate') AS td_rate,
    max((x - m) / s) FILTER (feature = 'int_rate') AS int_rate,
    max((x - m) / s) FILTER (feature = 'scramble_threat') AS scramble_threat,
    max((x - m) / s) FILTER (feature = 'rushing_yards_roll3') AS rushing_yards_roll3,
    max((x - m) / s) FILTER (feature = 'carries_roll3') AS carries_roll3,
    max((x - m) / s) FILTER (feature = 'rec_yards_roll3') AS rec_yards_roll3,
    max((x - m) / s) FILTER (feature = 'receptions_roll3') AS receptions_roll3,
    max((x - m) / s) FILTER (feature = 'targets_roll3') AS targets_roll3,
    max((x - m) / s) FILTER (feature = 'target_share_roll3') AS target_share_roll3
FROM given JOIN scalers USING (position, feature)
GROUP BY ALL

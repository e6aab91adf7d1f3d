SELECT position, unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (
    SELECT position, [
        'rolling_avg_pts_1', 'rolling_avg_pts_3', 'rolling_avg_pts_5', 'season_avg_pts',
        'opp_def_fp_roll4', 'implied_team_total', 'vegas_total', 'home', 'snap_pct',
        'injury_encoded'
    ] || CASE position
        WHEN 'QB' THEN [
            'passing_yards_roll3', 'completion_pct_roll3', 'ypa_roll3', 'comp_pct_season_avg',
            'attempts_season_avg', 'td_rate', 'int_rate', 'scramble_threat']
        WHEN 'RB' THEN [
            'rushing_yards_roll3', 'carries_roll3', 'rec_yards_roll3', 'receptions_roll3',
            'td_rate']
        ELSE [
            'receptions_roll3', 'rec_yards_roll3', 'targets_roll3', 'target_share_roll3', 'td_rate']
        END AS names
    FROM (SELECT unnest(['QB', 'RB', 'WR', 'TE']) AS position)
)

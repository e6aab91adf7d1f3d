WITH delivered AS (
    SELECT 'weekly_stats' AS source_table, stat_id AS id, season, week, [player_id] AS join_key,
        [completions, attempts, passing_yards, passing_tds, interceptions, carries, rushing_yards,
         rushing_tds, targets, receptions, receiving_yards, receiving_tds, fumbles_lost,
         two_pt_conversions, target_share, snap_pct, fantasy_points_ppr] AS numbers,
        position IN ('QB', 'RB', 'WR', 'TE') AS known
    FROM weekly_stats
    UNION ALL
    SELECT 'schedules', listing_id, season, week, [home_team, away_team],
        [spread_line, total_line], game_type = 'REG'
    FROM schedules
    UNION ALL
    SELECT 'injuries', report_id, season, week, [gsis_id], [], report_status IN
        ('Out', 'Doubtful', 'Questionable', 'Limited', 'Full', 'Full Participation in Practice')
    FROM injuries
), distinct_rows AS (
    SELECT *, count(*) AS copies FROM delivered GROUP BY ALL
), numbered AS (
    SELECT *, list_count(join_key) < len(join_key) AS null_key,
        row_number() OVER (PARTITION BY source_table, season, week, join_key) AS version
    FROM distinct_rows
)
SELECT source_table, season, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (null_key) AS n_null_key,
    count(*) FILTER (version = 2 AND NOT null_key) AS n_conflicts,
    count(*) FILTER (len([x FOR x IN numbers IF NOT isfinite(x)]) > 0) AS n_not_finite,
    count(*) FILTER (known IS NOT TRUE) AS n_other_label
FROM numbered
GROUP BY ALL

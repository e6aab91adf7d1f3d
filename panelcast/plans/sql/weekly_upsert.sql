-- uses: weekly_source, player_weeks_before_cutoff
SELECT player_id, season, week, w.stat_id, position, recent_team, fantasy_points_ppr,
    CASE WHEN b.stat_id IS NULL THEN 'inserted'
        WHEN b.stat_id = w.stat_id THEN 'kept'
        ELSE 'updated' END AS outcome
FROM weekly_source w LEFT JOIN player_weeks_before_cutoff b USING (player_id, season, week)

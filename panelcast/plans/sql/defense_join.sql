-- uses: weekly_source, schedule_join, defense_rating
SELECT g.player_id, g.season, g.week, w.position, g.opponent_team, d.opp_def_fp_roll4
FROM weekly_source w
JOIN schedule_join g USING (player_id, season, week)
LEFT JOIN defense_rating d
    ON d.team = g.opponent_team AND d.position = w.position
    AND d.season = g.season AND d.week = g.week

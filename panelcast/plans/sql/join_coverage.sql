-- uses: weekly_source, schedule_join, defense_join, worst_status
SELECT season, w.position, count(*) AS n_rows,
    count(*) - count(home) AS n_no_game,
    count(home) - count(implied_team_total) AS n_no_line,
    count(*) - count(g.opponent_team) AS n_no_opponent,
    count(home) FILTER (g.opponent_team != w.opponent_team) AS n_opponent_conflict,
    count(*) - count(opp_def_fp_roll4) AS n_no_defense,
    count(injury_encoded) AS n_reported
FROM weekly_source w
JOIN schedule_join g USING (player_id, season, week)
JOIN defense_join USING (player_id, season, week)
LEFT JOIN worst_status USING (player_id, season, week)
GROUP BY ALL

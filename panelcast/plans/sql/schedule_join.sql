-- uses: weekly_source, team_schedule
SELECT w.player_id, w.season, w.week, w.recent_team,
    coalesce(t.opponent_team, w.opponent_team) AS opponent_team,
    t.vegas_total, t.implied_team_total, t.home
FROM weekly_source w
LEFT JOIN team_schedule t ON t.season = w.season AND t.week = w.week AND t.team = w.recent_team

-- uses: schedule_source
SELECT season, week,
    if(home = 1, home_team, away_team) AS team,
    if(home = 1, away_team, home_team) AS opponent_team,
    total_line AS vegas_total,
    if(home = 1, total_line - spread_line, total_line + spread_line) / 2 AS implied_team_total,
    home
FROM (SELECT *, unnest([0, 1]) AS home FROM schedule_source)
WHERE home_team IS NOT NULL AND away_team IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, week, team ORDER BY updated_at DESC, listing_id DESC, home DESC) = 1

-- uses: engineer_features, weekly_source
SELECT * REPLACE (
    nullif(player_id, '') AS player_id,
    nullif(player_name, '') AS player_name,
    nullif(recent_team, '') AS recent_team,
    nullif(opponent_team, '') AS opponent_team,
    nullif(note, '') AS note
)
FROM (SELECT f.*, note FROM engineer_features f JOIN weekly_source USING (player_id, season, week))

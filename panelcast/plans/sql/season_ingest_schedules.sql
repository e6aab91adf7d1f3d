-- uses: season_file_fields, season_file_lines
SELECT file_id, line_no,
    max(number) FILTER (name = 'season')::INTEGER AS season,
    max(number) FILTER (name = 'week')::INTEGER AS week,
    max(text) FILTER (name = 'game_type') AS game_type,
    max(text) FILTER (name = 'home_team') AS home_team,
    max(text) FILTER (name = 'away_team') AS away_team,
    max(number) FILTER (name = 'spread_line') AS spread_line,
    max(number) FILTER (name = 'total_line') AS total_line
FROM season_file_fields
WHERE feed = 'schedules'
GROUP BY ALL
HAVING game_type = 'REG' OR NOT EXISTS (
    FROM season_file_lines l WHERE l.feed = 'schedules' AND list_contains(header, 'game_type'))

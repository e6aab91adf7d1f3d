-- uses: season_file_fields
SELECT file_id, line_no,
    max(text) FILTER (name = 'gsis_id') AS gsis_id,
    max(text) FILTER (name = 'player_id') AS player_id,
    max(number) FILTER (name = 'season')::INTEGER AS season,
    max(number) FILTER (name = 'week')::INTEGER AS week,
    max(text) FILTER (name = 'report_status') AS report_status,
    max(text) FILTER (name = 'primary_injury') AS primary_injury
FROM season_file_fields
WHERE feed = 'injuries'
GROUP BY ALL

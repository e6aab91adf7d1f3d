-- uses: season_file_fields, season_file_lines
WITH stacked AS (
    SELECT file_id, line_no,
        max(text) FILTER (name = 'player_id') AS player_id,
        max(text) FILTER (name = 'player_name') AS player_name,
        max(text) FILTER (name = 'position') AS position,
        max(text) FILTER (name = 'recent_team') AS recent_team,
        max(number) FILTER (name = 'season')::INTEGER AS season,
        max(number) FILTER (name = 'week')::INTEGER AS week,
        max(number) FILTER (name = 'completions') AS completions,
        max(number) FILTER (name = 'attempts') AS attempts,
        max(number) FILTER (name = 'passing_yards') AS passing_yards,
        max(number) FILTER (name = 'passing_tds') AS passing_tds,
        max(number) FILTER (name = 'interceptions') AS interceptions,
        max(number) FILTER (name = 'carries') AS carries,
        max(number) FILTER (name = 'rushing_yards') AS rushing_yards,
        max(number) FILTER (name = 'rushing_tds') AS rushing_tds,
        max(number) FILTER (name = 'targets') AS targets,
        max(number) FILTER (name = 'receptions') AS receptions,
        max(number) FILTER (name = 'receiving_yards') AS receiving_yards,
        max(number) FILTER (name = 'receiving_tds') AS receiving_tds,
        max(number) FILTER (name = 'target_share') AS target_share,
        max(number) FILTER (name = 'fantasy_points_ppr') AS fantasy_points_ppr
    FROM season_file_fields WHERE feed = 'weekly' GROUP BY ALL
), headers AS (
    SELECT list_distinct(flatten(list(header))) AS seen
    FROM season_file_lines WHERE feed = 'weekly' AND line_no = 0
)
SELECT stacked.* REPLACE (
    if('fantasy_points_ppr' IN seen, fantasy_points_ppr,
        if('receptions' IN seen, 1 * receptions, 0)
        + if('receiving_yards' IN seen, 0.1 * receiving_yards, 0)
        + if('receiving_tds' IN seen, 6 * receiving_tds, 0)
        + if('rushing_yards' IN seen, 0.1 * rushing_yards, 0)
        + if('rushing_tds' IN seen, 6 * rushing_tds, 0)
        + if('passing_yards' IN seen, 0.04 * passing_yards, 0)
        + if('passing_tds' IN seen, 4 * passing_tds, 0)
        + if('interceptions' IN seen, -2 * interceptions, 0)
    ) AS fantasy_points_ppr
)
FROM stacked, headers
WHERE position IN ('QB', 'RB', 'WR', 'TE')

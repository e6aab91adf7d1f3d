-- uses: weekly_source
SELECT player_id, season, week, position,
    row_number() OVER (PARTITION BY position ORDER BY season, week, player_id) - 1 AS row_index
FROM weekly_source
WHERE season < 2024

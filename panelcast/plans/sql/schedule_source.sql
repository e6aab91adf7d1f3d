SELECT * REPLACE (
    if(isfinite(spread_line), spread_line, NULL) AS spread_line,
    if(isfinite(total_line), total_line, NULL) AS total_line
)
FROM schedules
WHERE season BETWEEN 2010 AND 2025 AND game_type = 'REG'

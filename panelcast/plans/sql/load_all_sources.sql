-- uses: weekly_source, schedule_source, injury_source, team_schedule
SELECT dataset, season, count(*) AS n_rows, min(week) AS first_week, max(week) AS last_week
FROM (
    SELECT 'weekly' AS dataset, season, week FROM weekly_source
    UNION ALL SELECT 'schedules', season, week FROM schedule_source
    UNION ALL SELECT 'injuries', season, week FROM injury_source
    UNION ALL SELECT 'team_schedule', season, week FROM team_schedule
)
GROUP BY ALL

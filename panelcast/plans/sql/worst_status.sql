-- uses: injury_source
SELECT gsis_id AS player_id, season, week,
    min(CASE report_status WHEN 'Out' THEN 0 WHEN 'Doubtful' THEN 1 WHEN 'Questionable' THEN 2
        WHEN 'Limited' THEN 3 ELSE 4 END) AS injury_encoded
FROM injury_source
WHERE gsis_id IS NOT NULL
GROUP BY ALL

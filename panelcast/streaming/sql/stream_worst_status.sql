-- uses: worst_status, injury_source
SELECT s.*, count(DISTINCT report_id) AS n_reports
FROM worst_status s
JOIN injury_source r ON r.gsis_id = s.player_id AND r.season = s.season AND r.week = s.week
GROUP BY ALL

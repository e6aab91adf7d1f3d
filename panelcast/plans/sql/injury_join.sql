-- uses: weekly_source, worst_status
SELECT player_id, season, week, coalesce(injury_encoded, 4) AS injury_encoded
FROM weekly_source LEFT JOIN worst_status USING (player_id, season, week)

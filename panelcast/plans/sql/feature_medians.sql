-- uses: unfilled_features, position_features
WITH cells AS (
    FROM unfilled_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(
        * EXCLUDE (player_id, player_name, position, recent_team, opponent_team, season, week))))
)
SELECT feature, count(value) AS n_values, count(player_id) - count(value) AS n_missing,
    median(value) AS fill_value
FROM (SELECT feature FROM position_features UNION SELECT 'fantasy_points_ppr')
LEFT JOIN cells USING (feature)
GROUP BY ALL

-- uses: engineer_features, position_features
SELECT player_id, season, week, position, fantasy_points_ppr AS label, feature, place, value
FROM (
    FROM engineer_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (
        player_id, player_name, position, recent_team, opponent_team, season, week,
        fantasy_points_ppr))))
)
JOIN position_features USING (position, feature)

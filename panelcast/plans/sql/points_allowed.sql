-- uses: weekly_source, schedule_join
SELECT g.opponent_team AS team, position, season, week,
    count(*) AS n_players, coalesce(sum(fantasy_points_ppr), 0) AS fp_allowed
FROM weekly_source JOIN schedule_join g USING (player_id, season, week)
WHERE g.opponent_team IS NOT NULL
GROUP BY ALL

-- uses: weekly_source
SELECT load_no, season, if(load_no = 2, 'reused', 'built') AS action,
    count(*) AS n_rows, count(DISTINCT player_id) AS n_players
FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM weekly_source)
WHERE load_no = 3 OR season < 2024
GROUP BY ALL

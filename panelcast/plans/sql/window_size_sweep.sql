-- uses: weekly_source
SELECT position, window_size, count(error) AS n, avg(error) AS mae
FROM (
    SELECT position, window_size,
        abs(fantasy_points_ppr - avg(fantasy_points_ppr) OVER (
            PARTITION BY player_id, window_size ORDER BY season, week
            ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING)) AS error
    FROM (SELECT *, unnest(range(1, 17))::INTEGER AS window_size FROM weekly_source)
)
GROUP BY ALL
HAVING n > 5

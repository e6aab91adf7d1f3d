-- uses: filled_points
SELECT position, count(*) FILTER (season < 2024) AS n_train,
    count(*) FILTER (season = 2024) AS n_holdout,
    avg(points) FILTER (season < 2024) AS train_mean,
    n_train >= 100 AS eligible
FROM (SELECT unnest(['QB', 'RB', 'WR', 'TE']) AS position) LEFT JOIN filled_points USING (position)
GROUP BY position

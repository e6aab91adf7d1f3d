-- uses: chronological_index
WITH folds AS (
    SELECT position, fold, n - (5 - fold) * (n // 6) AS n_train, n // 6 AS n_valid
    FROM (
        SELECT position, count(*) AS n, unnest([0, 1, 2, 3, 4]) AS fold
        FROM chronological_index GROUP BY position HAVING n >= 100
    )
)
SELECT f.*, a.season AS first_season, a.week AS first_week, a.player_id AS first_player_id,
    z.season AS last_season, z.week AS last_week, z.player_id AS last_player_id
FROM folds f
JOIN chronological_index a ON a.position = f.position AND a.row_index = n_train
JOIN chronological_index z ON z.position = f.position AND z.row_index = n_train + n_valid - 1

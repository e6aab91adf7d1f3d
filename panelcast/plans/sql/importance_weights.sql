SELECT run_id, holdout_season, p.key AS position, f.key AS feature,
    try_cast(f.value AS DOUBLE) AS importance, list_position(json_keys(p.value), f.key) AS place
FROM past_runs, json_each(try_cast(importance_json AS JSON)) p, json_each(p.value) f
WHERE p.key IN ('QB', 'RB', 'WR', 'TE') AND f.type != 'NULL'

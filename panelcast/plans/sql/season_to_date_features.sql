-- uses: weekly_source
SELECT player_id, season, week,
    avg(fantasy_points_ppr) OVER so_far AS season_avg_pts,
    avg(attempts) OVER so_far AS attempts_season_avg,
    coalesce(avg(completions) OVER so_far / nullif(attempts_season_avg, 0), 0)
        AS comp_pct_season_avg,
    coalesce(avg(touchdowns) OVER so_far / nullif(avg(chances) OVER so_far, 0), 0) AS td_rate,
    coalesce(avg(interceptions) OVER so_far / nullif(attempts_season_avg, 0), 0) AS int_rate
FROM (
    SELECT *, list_sum([0, passing_tds, rushing_tds, receiving_tds]) AS touchdowns,
        list_sum([0, attempts, carries, targets]) AS chances
    FROM weekly_source
)
WINDOW so_far AS (
    PARTITION BY player_id, season ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

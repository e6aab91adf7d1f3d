-- uses: weekly_source
SELECT player_id, season, week,
    coalesce(avg(completions) OVER recent / nullif(avg(attempts) OVER recent, 0), 0)
        AS completion_pct_roll3,
    coalesce(avg(passing_yards) OVER recent / nullif(avg(attempts) OVER recent, 0), 0) AS ypa_roll3
FROM weekly_source
WINDOW recent AS (
    PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)

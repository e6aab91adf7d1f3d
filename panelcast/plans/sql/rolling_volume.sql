-- uses: weekly_source
SELECT player_id, season, week,
    avg(passing_yards) OVER recent AS passing_yards_roll3,
    avg(rushing_yards) OVER recent AS rushing_yards_roll3,
    avg(rushing_yards) OVER recent AS scramble_threat,
    avg(carries) OVER recent AS carries_roll3,
    avg(receiving_yards) OVER recent AS rec_yards_roll3,
    avg(receptions) OVER recent AS receptions_roll3,
    avg(targets) OVER recent AS targets_roll3,
    avg(target_share) OVER recent AS target_share_roll3
FROM weekly_source
WINDOW recent AS (
    PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)

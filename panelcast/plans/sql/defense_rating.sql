-- uses: points_allowed
SELECT team, position, season, week, fp_allowed,
    avg(fp_allowed) OVER (
        PARTITION BY team, position ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS opp_def_fp_roll4
FROM points_allowed

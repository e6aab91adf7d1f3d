-- uses: weekly_source
SELECT player_id, season, week,
    receptions + 0.1 * receiving_yards + 6 * receiving_tds + 0.1 * rushing_yards + 6 * rushing_tds
        + 0.04 * passing_yards + 4 * passing_tds - 2 * interceptions AS ppr_points,
    abs(ppr_points - fantasy_points_ppr) > 0.005 AS differs_from_feed
FROM weekly_source

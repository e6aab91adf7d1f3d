-- uses: season_file_report
SELECT feed, season, count(*) AS n_files, count(*) FILTER (status = 'skipped') AS n_skipped,
    sum(n_good)::BIGINT AS n_good, sum(n_bad)::BIGINT AS n_bad
FROM season_file_report
GROUP BY ALL

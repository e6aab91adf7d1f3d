-- uses: season_file_lines
SELECT file_id, f.feed, league, season, if(count(line_no) > 0, 'loaded', 'skipped') AS status,
    count(*) FILTER (good) AS n_good, count(*) FILTER (line_no > 0 AND NOT good) AS n_bad
FROM season_files f LEFT JOIN season_file_lines USING (file_id)
GROUP BY ALL

-- uses: season_file_lines
SELECT file_id, feed, line_no, name, nullif(fields[list_position(header, name)], '') AS text,
    if(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'), try_cast(text AS DOUBLE), NULL) AS number
FROM (SELECT *, unnest(list_distinct(header)) AS name FROM season_file_lines WHERE good)

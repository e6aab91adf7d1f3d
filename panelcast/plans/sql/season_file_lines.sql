WITH numbered AS (
    SELECT file_id, feed, unnest(lines) || ',' AS ended,
        generate_subscripts(lines, 1)::INTEGER - 1 AS line_no
    FROM (
        SELECT *, [line FOR line IN string_split_regex(body, '\r?\n') IF line != ''] AS lines
        FROM season_files
    )
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(ended, '(?:(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?,)*') THEN [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"', '')
        FOR field IN regexp_extract_all(ended, '((?:"(?:[^"]|"")*")?[^,]*),', 1)
    ] END AS fields
    FROM numbered
)
SELECT l.file_id, l.feed, l.line_no, h.fields AS header, l.fields,
    coalesce(
        len(l.fields) = len(header)
        AND regexp_full_match(l.fields[list_position(header, 'season')], '[0-9]{1,4}')
        AND regexp_full_match(l.fields[list_position(header, 'week')], '[0-9]{1,4}'), false) AS good
FROM parsed l JOIN parsed h ON h.file_id = l.file_id AND h.line_no = 0
WHERE list_has_all(h.fields, ['season', 'week'])

SELECT file_id, line_no, len(fields) AS n_fields, fields
FROM (
    SELECT file_id, line_no,
        CASE WHEN line = '' THEN [] ELSE [
            CASE WHEN starts_with(token, '"')
                THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(token, '^"(?:[^"]|"")*"?', '')
                ELSE token END
            FOR token IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
        ] END AS fields
    FROM landing_lines
)

-- The normalised fields of each file's header.
-- uses: csv_files
SELECT file_id, file_name,
    CASE WHEN header = '' THEN [] ELSE [
        trim(CASE WHEN starts_with(token, '"')
            THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(token, '^"(?:[^"]|"")*"?', '')
            ELSE token END, ' ')
        FOR token IN regexp_extract_all(',' || header, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] END AS names
FROM (
    SELECT file_id, file_name, translate(
        regexp_replace(coalesce(line, ''), '^\x{FEFF}', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS header
    FROM csv_files LEFT JOIN (SELECT * FROM landing_lines WHERE line_no = 1) USING (file_id)
)

-- uses: header_names, schema_autodetect
SELECT file_name, len(names) AS n_fields,
    [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
    [name FOR name IN expected IF list_position(names, name) <> list_position(expected, name)] AS misplaced,
    len([name FOR name IN names IF NOT list_contains(expected, name)]) AS unknown_fields,
    names[1:19] = expected AS layout_ok
FROM (SELECT *, (SELECT list(column_name ORDER BY column_no) FROM schema_autodetect) AS expected FROM header_names)

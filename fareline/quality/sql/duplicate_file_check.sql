-- uses: skip_file_header
SELECT file_name, len(content) AS data_lines,
    first_value(file_name) OVER copies AS original_name, row_number() OVER copies > 1 AS is_copy
FROM (SELECT file_id, list(line ORDER BY line) AS content FROM skip_file_header GROUP BY file_id)
JOIN landing_files USING (file_id)
WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_id)

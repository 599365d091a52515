-- uses: csv_files, csv_split_fields
SELECT file_name, batch_key,
    count(*) FILTER (line_no > 1 AND n_fields >= 19) AS good_rows,
    count(*) FILTER (line_no > 1 AND n_fields < 19) AS bad_rows,
    EXISTS (FROM csv_files WHERE batch_key = skipped.batch_key) AS batch_loaded
FROM (FROM landing_files ANTI JOIN csv_files USING (file_id)) AS skipped
LEFT JOIN csv_split_fields USING (file_id)
GROUP BY file_name, batch_key

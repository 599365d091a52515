-- uses: clean_trips, csv_files, schema_autodetect
WITH misfit_lines AS (
    SELECT DISTINCT file_id, line_no
    FROM clean_trips
    UNPIVOT (content FOR column_name IN (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))
    JOIN schema_autodetect USING (column_name)
    WHERE data_type = 'timestamp_ntz' AND content <> '' AND @wall_clock(content) IS NULL
), counts AS (
    SELECT file_name,
        (SELECT count(*) FROM clean_trips WHERE file_id = csv_files.file_id) AS records,
        (SELECT count(*) FROM misfit_lines WHERE file_id = csv_files.file_id) AS misfits
    FROM csv_files
)
SELECT *, misfits = 0 AS accepted, CASE WHEN misfits = 0 THEN records ELSE 0 END AS appended_rows FROM counts

-- uses: clean_trips, csv_files
SELECT file_id, line_no, batch_key, clean_trips.* EXCLUDE (file_id, line_no)
FROM clean_trips JOIN csv_files AS own USING (file_id)
WHERE NOT EXISTS (
    SELECT 1 FROM csv_files AS rival
    WHERE rival.batch_key = own.batch_key AND (rival.arrived_at, rival.file_id) > (own.arrived_at, own.file_id)
)

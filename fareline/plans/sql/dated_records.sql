-- uses: clean_trips
SELECT clean_trips.* EXCLUDE (file_id, line_no), CAST(arrived_at AS DATE) AS load_date
FROM clean_trips JOIN landing_files USING (file_id)

-- uses: clean_trips
SELECT * EXCLUDE (file_id, line_no) FROM clean_trips

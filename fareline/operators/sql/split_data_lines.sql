-- uses: csv_split_fields, skip_file_header
SELECT * FROM skip_file_header JOIN csv_split_fields USING (file_id, line_no)

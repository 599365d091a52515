-- uses: csv_files
SELECT file_id, line_no, line FROM landing_lines JOIN csv_files USING (file_id) WHERE line_no > 1

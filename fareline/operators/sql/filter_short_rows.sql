-- uses: split_data_lines
SELECT file_id, line_no, line, n_fields FROM split_data_lines WHERE n_fields >= 19

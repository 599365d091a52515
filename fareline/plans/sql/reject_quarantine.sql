-- uses: split_data_lines
SELECT file_id, line_no, line, n_fields, 'too_few_fields' AS reason FROM split_data_lines WHERE n_fields < 19

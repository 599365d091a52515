-- uses: split_data_lines
SELECT count(*) FILTER (n_fields >= 19) AS good_rows, count(*) FILTER (n_fields < 19) AS bad_rows FROM split_data_lines

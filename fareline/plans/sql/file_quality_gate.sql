-- uses: csv_files, split_data_lines
SELECT *, bad_rows / nullif(good_rows + bad_rows, 0) AS bad_share,
    good_rows > 0 AND 19 * bad_rows <= good_rows AS passed,
    CASE WHEN passed THEN good_rows ELSE 0 END AS loaded_rows
FROM (
    SELECT file_name, count(*) FILTER (n_fields >= 19) AS good_rows, count(*) FILTER (n_fields < 19) AS bad_rows
    FROM csv_files LEFT JOIN split_data_lines USING (file_id)
    GROUP BY file_name
)

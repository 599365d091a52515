-- uses: dated_records
SELECT * FROM trip_records UNION ALL SELECT * FROM dated_records

-- uses: clean_trips
SELECT file_id, line_no, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag FROM clean_trips

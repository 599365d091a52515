-- uses: clean_trips
SELECT file_id, line_no, vendorid, passenger_count, ratecodeid, payment_type FROM clean_trips

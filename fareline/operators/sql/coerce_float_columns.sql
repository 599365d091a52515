-- uses: clean_trips
SELECT file_id, line_no, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM clean_trips

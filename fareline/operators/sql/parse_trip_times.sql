-- uses: parsed_trips
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_ts, dropoff_ts, pickup_date, pickup_hour FROM parsed_trips

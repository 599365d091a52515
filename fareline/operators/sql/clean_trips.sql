-- uses: typed_fields
SELECT file_id, line_no,
    integers[1] AS vendorid, fields[2] AS tpep_pickup_datetime, fields[3] AS tpep_dropoff_datetime,
    integers[4] AS passenger_count, doubles[5] AS trip_distance, integers[6] AS ratecodeid,
    fields[7] AS store_and_fwd_flag, doubles[8] AS pickup_longitude, doubles[9] AS pickup_latitude,
    doubles[10] AS dropoff_longitude, doubles[11] AS dropoff_latitude, integers[12] AS payment_type,
    doubles[13] AS fare_amount, doubles[14] AS extra, doubles[15] AS mta_tax, doubles[16] AS tip_amount,
    doubles[17] AS tolls_amount, doubles[18] AS improvement_surcharge, doubles[19] AS total_amount
FROM typed_fields
WHERE n_fields >= 19

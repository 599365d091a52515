-- uses: header_names, header_layout_check, typed_fields
SELECT file_id, line_no,
    integers[list_position(names, 'vendorid')] AS vendorid,
    fields[list_position(names, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
    fields[list_position(names, 'tpep_dropoff_datetime')] AS tpep_dropoff_datetime,
    integers[list_position(names, 'passenger_count')] AS passenger_count,
    doubles[list_position(names, 'trip_distance')] AS trip_distance,
    integers[list_position(names, 'ratecodeid')] AS ratecodeid,
    fields[list_position(names, 'store_and_fwd_flag')] AS store_and_fwd_flag,
    doubles[list_position(names, 'pickup_longitude')] AS pickup_longitude,
    doubles[list_position(names, 'pickup_latitude')] AS pickup_latitude,
    doubles[list_position(names, 'dropoff_longitude')] AS dropoff_longitude,
    doubles[list_position(names, 'dropoff_latitude')] AS dropoff_latitude,
    integers[list_position(names, 'payment_type')] AS payment_type,
    doubles[list_position(names, 'fare_amount')] AS fare_amount,
    doubles[list_position(names, 'extra')] AS extra,
    doubles[list_position(names, 'mta_tax')] AS mta_tax,
    doubles[list_position(names, 'tip_amount')] AS tip_amount,
    doubles[list_position(names, 'tolls_amount')] AS tolls_amount,
    doubles[list_position(names, 'improvement_surcharge')] AS improvement_surcharge,
    doubles[list_position(names, 'total_amount')] AS total_amount
FROM typed_fields JOIN header_names USING (file_id)
WHERE n_fields >= len(names) AND file_name IN (SELECT file_name FROM header_layout_check WHERE len(missing) < 19)

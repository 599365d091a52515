WITH columns AS (
    SELECT [
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'ratecodeid',
        'store_and_fwd_flag', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
        'total_amount'
    ] AS names
), texts AS (
    SELECT column_name, bool_and(@wall_clock(content) IS NOT NULL) AS all_times
    FROM trip_records
    UNPIVOT (content FOR column_name IN (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))
    WHERE content <> ''
    GROUP BY column_name
)
SELECT column_name, column_no,
    CASE WHEN all_times THEN 'timestamp_ntz'
        WHEN column_no IN (2, 3, 7) THEN 'string'
        WHEN column_no IN (1, 4, 6, 12) THEN 'bigint'
        ELSE 'double' END AS data_type
FROM (SELECT unnest(names) AS column_name, unnest(range(1, 20)) AS column_no FROM columns)
LEFT JOIN texts USING (column_name)

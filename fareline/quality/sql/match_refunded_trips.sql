WITH rides AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
        store_and_fwd_flag, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
        @amount(total_amount) AS amount
    FROM trip_records
), pairs AS (
    SELECT * REPLACE (-amount AS amount) FROM rides WHERE amount < 0 INTERSECT ALL SELECT * FROM rides
)
SELECT vendorid, payment_type, count(*) FILTER (NOT is_pair) AS n_rows, count(*) FILTER (amount < 0) AS refunds,
    count(*) FILTER (is_pair) AS matched_refunds, n_rows - refunds - matched_refunds AS net_trips
FROM (SELECT *, false AS is_pair FROM rides UNION ALL SELECT *, true FROM pairs)
GROUP BY vendorid, payment_type

SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, payment_type, total_amount,
    (100 * (
        @amount(total_amount) - @amount(fare_amount) - @amount(extra) - @amount(mta_tax) - @amount(tip_amount)
        - @amount(tolls_amount) - @amount(improvement_surcharge)
    ))::BIGINT AS gap_cents
FROM trip_records
WHERE gap_cents <> 0

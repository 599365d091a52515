-- uses: parsed_trips, revenue_by_payment_type
SELECT 'payment' AS chart, payment_type::VARCHAR AS bucket, payment_label, trips, revenue FROM revenue_by_payment_type
UNION ALL
SELECT 'day', pickup_date::VARCHAR, NULL, count(*), sum(amount)::DOUBLE
FROM parsed_trips WHERE pickup_ts IS NOT NULL GROUP BY pickup_date
UNION ALL
SELECT 'hour', printf('%02d', pickup_hour), NULL, count(*), sum(amount)::DOUBLE
FROM parsed_trips WHERE pickup_ts IS NOT NULL GROUP BY pickup_hour

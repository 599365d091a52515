-- uses: parsed_trips
SELECT passenger_count AS segment, payment_type, count(*) AS trips, sum(amount)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY passenger_count) AS trip_share
FROM parsed_trips
GROUP BY passenger_count, payment_type

-- uses: parsed_trips
SELECT grouping(pickup_date, pickup_hour, vendorid, payment_type)::BIGINT AS rolled_up,
    pickup_date, pickup_hour, vendorid, payment_type, count(*) AS trips, sum(amount)::DOUBLE AS revenue
FROM parsed_trips
GROUP BY CUBE (pickup_date, pickup_hour, vendorid, payment_type)
HAVING count(*) > 0

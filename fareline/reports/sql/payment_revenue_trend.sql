-- uses: parsed_trips
SELECT pickup_date, payment_type, count(*) AS trips, sum(amount)::DOUBLE AS revenue,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY pickup_date), 0)::DOUBLE AS day_share,
    (sum(sum(amount)) OVER (PARTITION BY payment_type ORDER BY pickup_date))::DOUBLE AS revenue_to_date
FROM parsed_trips
WHERE pickup_ts IS NOT NULL
GROUP BY pickup_date, payment_type

SELECT distance_band, payment_type, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY distance_band) AS trip_share,
    median(fare_amount) AS median_fare, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM (
    SELECT *,
        CASE WHEN trip_distance >= 0 AND trip_distance < 2 THEN 'short'
            WHEN trip_distance >= 2 AND trip_distance < 5 THEN 'medium'
            WHEN trip_distance >= 5 AND trip_distance < 100 THEN 'long'
            ELSE 'unknown' END AS distance_band
    FROM trip_records
    WHERE fare_amount >= 0.01 AND fare_amount < 1e16 AND tip_amount >= 0 AND tip_amount < 1e16
)
GROUP BY distance_band, payment_type

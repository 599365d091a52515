-- uses: parsed_trips
SELECT @day_type(pickup_date) AS day_type, pickup_hour, count(*) AS trips, median(minutes) AS median_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes, median(trip_distance * 60 / minutes) AS median_mph
FROM parsed_trips
WHERE completed AND trip_distance > 0 AND trip_distance < 100
GROUP BY ALL

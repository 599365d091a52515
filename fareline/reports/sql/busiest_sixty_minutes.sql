-- uses: parsed_trips
SELECT DISTINCT ON (pickup_date) pickup_date, pickup_ts AS window_start,
    count(*) OVER (ORDER BY epoch_us(pickup_ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS trips
FROM parsed_trips
WHERE pickup_ts IS NOT NULL
ORDER BY pickup_date, trips DESC, window_start

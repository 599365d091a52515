-- The trips of every day from the first to the last.
-- uses: daily_trip_trend
SELECT pickup_date, coalesce(trips, 0) AS trips
FROM (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM daily_trip_trend
)
LEFT JOIN daily_trip_trend USING (pickup_date)

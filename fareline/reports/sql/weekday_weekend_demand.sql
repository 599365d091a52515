-- uses: calendar_days
SELECT @day_type(pickup_date) AS day_type, count(*) AS days, sum(trips)::BIGINT AS trips, avg(trips) AS avg_daily_trips
FROM calendar_days
GROUP BY day_type

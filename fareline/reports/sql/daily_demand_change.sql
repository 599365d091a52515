-- uses: calendar_days
SELECT pickup_date, trips, trips - lag(trips) OVER (ORDER BY pickup_date) AS change,
    avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS moving_avg
FROM calendar_days

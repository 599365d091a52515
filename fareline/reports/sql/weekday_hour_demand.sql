-- uses: calendar_days, parsed_trips
SELECT isodow(pickup_date) AS weekday_no, pickup_hour, sum(n)::BIGINT AS trips, avg(n) AS avg_trips, max(n) AS max_trips
FROM (
    SELECT pickup_date, pickup_hour, count(pickup_ts) AS n
    FROM (SELECT pickup_date, unnest(range(24)) AS pickup_hour FROM calendar_days)
    LEFT JOIN parsed_trips USING (pickup_date, pickup_hour)
    GROUP BY ALL
)
GROUP BY ALL

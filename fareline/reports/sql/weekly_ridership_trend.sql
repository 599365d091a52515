-- uses: calendar_days, parsed_trips
WITH weeks AS (
    SELECT vendorid,
        unnest((SELECT list(DISTINCT date_trunc('week', pickup_date)::DATE) FROM calendar_days)) AS week_start
    FROM (SELECT DISTINCT vendorid FROM parsed_trips WHERE pickup_ts IS NOT NULL)
), totals AS (
    SELECT weeks.vendorid, week_start, count(pickup_ts) AS trips,
        coalesce(sum(passenger_count) FILTER (passenger_count BETWEEN 1 AND 9), 0)::BIGINT AS passengers
    FROM weeks LEFT JOIN parsed_trips
        ON weeks.vendorid IS NOT DISTINCT FROM parsed_trips.vendorid AND week_start = date_trunc('week', pickup_date)
    GROUP BY ALL
)
SELECT *, (trips - lag(trips) OVER vendor) / nullif(lag(trips) OVER vendor, 0) AS growth
FROM totals
WINDOW vendor AS (PARTITION BY vendorid ORDER BY week_start)

-- uses: parsed_trips
WITH pieces AS (
    SELECT hour_start, greatest(pickup_ts, hour_start) AS begins,
        least(dropoff_ts, hour_start + INTERVAL 1 HOUR) AS ends
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM parsed_trips WHERE completed
    )
), levels AS (
    SELECT hour_start, sum(step) OVER (PARTITION BY hour_start ORDER BY instant) AS under_way
    FROM (SELECT hour_start, unnest([begins, ends]) AS instant, unnest([1, -1]) AS step FROM pieces)
)
SELECT hour_start, count(*) AS trips, peak_trips, sum(epoch_us(ends) - epoch_us(begins)) / 1e6 AS busy_seconds
FROM pieces JOIN (SELECT hour_start, max(under_way)::BIGINT AS peak_trips FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY ALL

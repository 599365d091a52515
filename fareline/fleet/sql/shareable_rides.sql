-- uses: parsed_trips
WITH rides AS (
    SELECT DISTINCT pickup_ts, pickup_longitude AS x, pickup_latitude AS y, dropoff_longitude AS u, dropoff_latitude AS v
    FROM parsed_trips WHERE pickup_ts IS NOT NULL AND cell_x IS NOT NULL AND to_x IS NOT NULL
), shareable AS (
    SELECT DISTINCT a.*
    FROM rides AS a JOIN rides AS b
        ON b.pickup_ts BETWEEN a.pickup_ts - INTERVAL 5 MINUTE AND a.pickup_ts + INTERVAL 5 MINUTE
    WHERE a <> b AND sin(250 / 6371e3) ** 2 >= greatest(
        sin(radians(b.y - a.y) / 2) ** 2 + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2,
        sin(radians(b.v - a.v) / 2) ** 2 + cos(radians(a.v)) * cos(radians(b.v)) * sin(radians(b.u - a.u) / 2) ** 2
    )
)
SELECT date_trunc('hour', pickup_ts) AS hour_start, count(*) AS rides, count(shareable.x) AS shareable_rides
FROM rides LEFT JOIN shareable USING (pickup_ts, x, y, u, v)
GROUP BY 1

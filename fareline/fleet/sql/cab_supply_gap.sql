-- uses: parsed_trips
SELECT cell_x, cell_y, hour_of_day, count(*) FILTER (step = 1) AS pickups, count(*) FILTER (step = -1) AS dropoffs,
    sum(step)::BIGINT AS gap,
    (sum(sum(step)) OVER (PARTITION BY cell_x, cell_y ORDER BY hour_of_day))::BIGINT AS gap_so_far
FROM (
    SELECT cell_x, cell_y, pickup_hour AS hour_of_day, 1 AS step FROM parsed_trips
    UNION ALL
    SELECT to_x, to_y, hour(dropoff_ts), -1 FROM parsed_trips
)
WHERE cell_x IS NOT NULL AND hour_of_day IS NOT NULL
GROUP BY cell_x, cell_y, hour_of_day

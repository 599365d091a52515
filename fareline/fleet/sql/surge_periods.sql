-- uses: parsed_trips
WITH hours AS (
    SELECT cell_x, cell_y, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
    FROM parsed_trips WHERE pickup_ts IS NOT NULL AND cell_x IS NOT NULL GROUP BY ALL
), surging AS (
    SELECT * FROM hours
    QUALIFY n >= 3 AND n * (max(hour_start::DATE) OVER () - min(hour_start::DATE) OVER () + 1)
        >= 3 * sum(n) OVER (PARTITION BY cell_x, cell_y, hour(hour_start))
)
SELECT cell_x, cell_y, min(hour_start) AS period_start, count(*) AS n_hours,
    sum(n)::BIGINT AS trips, max(n) AS peak_trips
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY hour_start)) AS run
    FROM surging
)
GROUP BY cell_x, cell_y, run

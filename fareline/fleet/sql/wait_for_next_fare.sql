-- uses: parsed_trips
WITH rides AS (SELECT * FROM parsed_trips WHERE completed AND cell_x IS NOT NULL AND to_x IS NOT NULL)
SELECT freed.to_x AS cell_x, freed.to_y AS cell_y, hour(freed.dropoff_ts) AS dropoff_hour, count(*) AS dropoffs,
    count(*) - count(fare.pickup_ts) AS no_next_fare,
    median((epoch_us(fare.pickup_ts) - epoch_us(freed.dropoff_ts)) / 60e6) AS median_wait_minutes
FROM rides AS freed ASOF LEFT JOIN rides AS fare
    ON fare.cell_x = freed.to_x AND fare.cell_y = freed.to_y AND freed.dropoff_ts <= fare.pickup_ts
GROUP BY 1, 2, 3

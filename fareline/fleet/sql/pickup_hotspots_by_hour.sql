-- uses: parsed_trips
SELECT pickup_hour, row_number() OVER (PARTITION BY pickup_hour ORDER BY count(*) DESC, cell_x, cell_y) AS cell_rank,
    cell_x, cell_y, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS hour_share
FROM parsed_trips
WHERE pickup_ts IS NOT NULL AND cell_x IS NOT NULL
GROUP BY pickup_hour, cell_x, cell_y
QUALIFY cell_rank <= 10

-- The trip history with its times, its total as an exact amount, and the cells of its valid points.
SELECT *,
    @wall_clock(tpep_pickup_datetime) AS pickup_ts,
    @wall_clock(tpep_dropoff_datetime) AS dropoff_ts,
    CAST(pickup_ts AS DATE) AS pickup_date,
    hour(pickup_ts) AS pickup_hour,
    (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60e6 AS minutes,
    minutes > 0 AND minutes <= 180 AS completed,
    @amount(total_amount) AS amount,
    CASE WHEN @valid_point(pickup_) THEN floor(pickup_longitude * 100)::BIGINT END AS cell_x,
    CASE WHEN @valid_point(pickup_) THEN floor(pickup_latitude * 100)::BIGINT END AS cell_y,
    CASE WHEN @valid_point(dropoff_) THEN floor(dropoff_longitude * 100)::BIGINT END AS to_x,
    CASE WHEN @valid_point(dropoff_) THEN floor(dropoff_latitude * 100)::BIGINT END AS to_y
FROM trip_records

WITH timed AS (
    SELECT *, @wall_clock(tpep_dropoff_datetime) - @wall_clock(tpep_pickup_datetime) AS duration FROM trip_records
)
SELECT * EXCLUDE (duration), [
    fault FOR fault IN [
        CASE WHEN duration IS NULL THEN 'bad_time' END,
        CASE WHEN duration <= INTERVAL 0 HOUR OR duration > INTERVAL 3 HOUR THEN 'bad_duration' END,
        CASE WHEN (@valid_point(pickup_) AND @valid_point(dropoff_)) IS NOT TRUE THEN 'bad_point' END,
        CASE WHEN (isfinite(trip_distance) AND trip_distance >= 0) IS NOT TRUE THEN 'bad_distance' END,
        CASE WHEN (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'bad_total' END
    ] IF fault IS NOT NULL
] AS faults
FROM timed

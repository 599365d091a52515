-- uses: parsed_trips
WITH windows AS (
    SELECT *, unnest([-7, 0, 7]) AS shift FROM city_events WHERE ends_at > starts_at
), covered AS (
    SELECT event_id, shift
    FROM windows JOIN parsed_trips
        ON pickup_ts >= starts_at + to_days(shift) AND pickup_ts < ends_at + INTERVAL 1 HOUR + to_days(shift)
    WHERE CASE WHEN @valid_point() IS NOT TRUE THEN true WHEN cell_x IS NOT NULL THEN
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(pickup_latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(pickup_latitude))
                * sin(radians(pickup_longitude - longitude) / 2) ** 2
        ))) <= 500 END
)
SELECT event_id, count(*) FILTER (shift = 0) AS trips, count(*) FILTER (shift <> 0) / 2 AS usual_trips,
    trips / nullif(usual_trips, 0) AS uplift
FROM (SELECT DISTINCT event_id FROM windows) LEFT JOIN covered USING (event_id)
GROUP BY event_id

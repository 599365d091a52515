WITH zones AS (
    SELECT zone_id, [c.longitude FOR c IN outline] AS xs, [c.latitude FOR c IN outline] AS ys
    FROM city_zones
    WHERE len(outline) >= 3
        AND len([c FOR c IN outline IF isfinite(c.longitude) AND isfinite(c.latitude)]) = len(outline)
), edges AS (
    SELECT zone_id, unnest(xs) AS x1, unnest(ys) AS y1, unnest(xs[2:] || xs[:1]) AS x2, unnest(ys[2:] || ys[:1]) AS y2
    FROM zones
), points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM trip_records WHERE @valid_point(pickup_)
    UNION
    SELECT dropoff_longitude, dropoff_latitude FROM trip_records WHERE @valid_point(dropoff_)
), in_box AS MATERIALIZED (
    SELECT x, y, zone_id
    FROM points JOIN zones ON x BETWEEN list_min(xs) AND list_max(xs) AND y BETWEEN list_min(ys) AND list_max(ys)
), inside AS (
    SELECT x, y, zone_id
    FROM in_box JOIN edges USING (zone_id)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        OR bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
        )
), placed AS (
    SELECT x, y, min(zone_id) AS zone_id FROM inside GROUP BY ALL
)
SELECT a.zone_id AS pickup_zone_id, b.zone_id AS dropoff_zone_id, count(*) AS trips,
    sum(@amount(total_amount))::DOUBLE AS revenue
FROM trip_records
LEFT JOIN placed AS a ON a.x = pickup_longitude AND a.y = pickup_latitude
LEFT JOIN placed AS b ON b.x = dropoff_longitude AND b.y = dropoff_latitude
GROUP BY ALL

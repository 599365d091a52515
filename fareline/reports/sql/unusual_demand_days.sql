-- uses: calendar_days
WITH days AS (
    SELECT *,
        (SELECT median(trips) FROM calendar_days WHERE abs(pickup_date - own.pickup_date) IN (7, 14, 21, 28))
            AS usual_trips
    FROM calendar_days AS own
)
SELECT *,
    CASE WHEN trips > 1.25 * usual_trips THEN 'high' WHEN trips < 0.75 * usual_trips THEN 'low' ELSE 'normal' END
        AS verdict,
    (SELECT count(*) FROM city_events WHERE CAST(starts_at AS DATE) = pickup_date) AS event_count
FROM days

-- uses: parsed_trips
SELECT pickup_hour, count(*) AS trips FROM parsed_trips WHERE pickup_ts IS NOT NULL GROUP BY pickup_hour

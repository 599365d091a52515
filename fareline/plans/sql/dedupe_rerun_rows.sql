SELECT * EXCLUDE (load_date), min(load_date) AS load_date, count(*) AS copies FROM trip_records GROUP BY ALL

-- uses: project_trip_record
WITH stored AS (
    SELECT * EXCLUDE (load_date) FROM trip_records
), sides AS (
    SELECT tpep_pickup_datetime, 'landing' AS side FROM project_trip_record
    UNION ALL SELECT tpep_pickup_datetime, 'table' FROM stored
    UNION ALL SELECT tpep_pickup_datetime, 'both' FROM (FROM project_trip_record INTERSECT ALL FROM stored)
)
SELECT CAST(@wall_clock(tpep_pickup_datetime) AS DATE) AS pickup_date,
    count(*) FILTER (side = 'landing') AS landing_rows, count(*) FILTER (side = 'table') AS table_rows,
    count(*) FILTER (side = 'both') AS matched_rows,
    landing_rows - matched_rows AS only_landing, table_rows - matched_rows AS only_table
FROM sides
GROUP BY pickup_date

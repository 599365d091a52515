-- uses: dated_records
SELECT CAST(@wall_clock(tpep_pickup_datetime) AS DATE) AS pickup_date,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after,
    sum(@amount(total_amount))::DOUBLE AS revenue
FROM (SELECT *, true AS is_new FROM dated_records UNION ALL SELECT *, false FROM trip_records)
GROUP BY pickup_date

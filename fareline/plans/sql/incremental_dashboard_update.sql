-- uses: sink_table_append
SELECT CAST(pickup_ts AS DATE) AS pickup_date, hour(pickup_ts) AS pickup_hour, payment_type, count(*) AS trips,
    sum(@amount(total_amount))::DOUBLE AS revenue
FROM (SELECT *, @wall_clock(tpep_pickup_datetime) AS pickup_ts FROM sink_table_append)
GROUP BY ALL

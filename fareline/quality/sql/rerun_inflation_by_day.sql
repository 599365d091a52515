-- uses: dedupe_rerun_rows
SELECT CAST(@wall_clock(tpep_pickup_datetime) AS DATE) AS pickup_date,
    sum(copies)::BIGINT AS n_rows, count(*) AS distinct_trips,
    sum(copies * @amount(total_amount))::DOUBLE AS revenue, sum(@amount(total_amount))::DOUBLE AS distinct_revenue
FROM dedupe_rerun_rows
GROUP BY pickup_date

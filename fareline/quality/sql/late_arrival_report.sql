-- uses: dedupe_rerun_rows
SELECT vendorid, lag_days, count(*) AS trips,
    sum(count(*)) OVER (PARTITION BY vendorid ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY vendorid)
        AS loaded_share
FROM (SELECT vendorid, load_date - CAST(@wall_clock(tpep_pickup_datetime) AS DATE) AS lag_days FROM dedupe_rerun_rows)
WHERE lag_days IS NOT NULL
GROUP BY vendorid, lag_days

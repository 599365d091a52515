-- uses: parsed_trips
SELECT date_trunc('month', pickup_date)::DATE AS month_start, vendorid, payment_type, component,
    count(@amount(charge)) AS n_values, sum(@amount(charge))::DOUBLE AS amount
FROM parsed_trips
UNPIVOT INCLUDE NULLS (
    charge FOR component IN (fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge)
)
WHERE pickup_ts IS NOT NULL
GROUP BY ALL

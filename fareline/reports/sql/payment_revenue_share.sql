-- uses: parsed_trips
SELECT payment_type, sum(amount)::DOUBLE AS revenue,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS share,
    rank() OVER (ORDER BY sum(amount) DESC NULLS LAST) AS revenue_rank
FROM parsed_trips
GROUP BY payment_type

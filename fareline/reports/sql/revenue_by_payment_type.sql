-- uses: label_payment_type
SELECT payment_type, payment_label, sum(@amount(total_amount))::DOUBLE AS revenue, count(*) AS trips
FROM label_payment_type
GROUP BY ALL

SELECT trip_records.*, @label(payment_type) AS payment_label
FROM trip_records LEFT JOIN payment_labels USING (payment_type)

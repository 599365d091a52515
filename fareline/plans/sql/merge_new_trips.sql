-- uses: dated_records
SELECT * FROM trip_records
UNION ALL
SELECT * EXCLUDE (is_new)
FROM (
    SELECT * EXCLUDE (load_date, is_new), min(load_date) AS load_date, bool_and(is_new) AS is_new
    FROM (SELECT *, true AS is_new FROM dated_records UNION ALL SELECT *, false FROM trip_records)
    GROUP BY ALL
)
WHERE is_new

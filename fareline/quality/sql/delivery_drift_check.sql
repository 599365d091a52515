-- uses: clean_trips
WITH codes AS (
    SELECT file_id, unnest(['passenger_count', 'ratecodeid', 'store_and_fwd_flag', 'payment_type']) AS column_name,
        unnest([passenger_count::VARCHAR, ratecodeid::VARCHAR, store_and_fwd_flag, payment_type::VARCHAR]) AS code
    FROM (SELECT * FROM clean_trips UNION ALL BY NAME SELECT * FROM trip_records)
), shares AS (
    SELECT file_id, column_name, code, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY file_id, column_name) AS share
    FROM codes GROUP BY file_id, column_name, code
)
SELECT file_name, landed.column_name, sum(landed.n)::BIGINT AS records,
    CASE WHEN EXISTS (FROM trip_records) THEN 1 - sum(least(landed.share, coalesce(history.share, 0))) END AS drift
FROM shares AS landed
JOIN landing_files USING (file_id)
LEFT JOIN shares AS history
    ON history.file_id IS NULL AND history.column_name = landed.column_name
    AND history.code IS NOT DISTINCT FROM landed.code
GROUP BY file_name, landed.column_name

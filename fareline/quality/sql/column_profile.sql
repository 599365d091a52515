-- uses: schema_autodetect
WITH cells AS (
    SELECT column_name, content, CASE WHEN data_type IN ('bigint', 'double') THEN content::DOUBLE END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM trip_records)
    UNPIVOT (content FOR column_name IN (COLUMNS(*)))
    JOIN schema_autodetect USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM trip_records) AS n_rows,
    (SELECT count(*) FROM trip_records) - count(content) AS null_values,
    count(*) FILTER (content = '') AS empty_values, count(*) FILTER (NOT isfinite(number)) AS non_finite,
    count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE content END) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value,
    max(length(content)) FILTER (number IS NULL) AS max_length
FROM schema_autodetect LEFT JOIN cells USING (column_name)
GROUP BY column_name

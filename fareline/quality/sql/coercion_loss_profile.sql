-- uses: schema_autodetect, typed_fields
WITH cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS content, unnest(integers) AS as_integer, unnest(doubles) AS as_double
    FROM typed_fields WHERE n_fields >= 19
), numbers AS (
    SELECT *, CASE WHEN data_type = 'bigint' THEN as_integer ELSE as_double END AS converted
    FROM cells JOIN schema_autodetect USING (column_no) WHERE data_type IN ('bigint', 'double')
)
SELECT file_name, column_name, count(*) AS records, count(*) FILTER (content = '') AS empty_values,
    count(*) FILTER (content <> '' AND converted IS NULL) AS lost_values,
    count(*) FILTER (NOT isfinite(converted)) AS non_finite
FROM numbers JOIN landing_files USING (file_id)
GROUP BY ALL

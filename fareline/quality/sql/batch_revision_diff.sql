-- uses: clean_trips, csv_files
WITH revisions AS (
    SELECT batch_key, file_name, lag(file_name) OVER batch AS replaces, file_id AS new_id,
        lag(file_id) OVER batch AS old_id
    FROM csv_files WHERE batch_key IS NOT NULL
    WINDOW batch AS (PARTITION BY batch_key ORDER BY arrived_at, file_id)
    QUALIFY old_id IS NOT NULL
), new_rows AS (
    SELECT new_id, clean_trips.* EXCLUDE (file_id, line_no) FROM revisions JOIN clean_trips ON file_id = new_id
), old_rows AS (
    SELECT new_id, clean_trips.* EXCLUDE (file_id, line_no) FROM revisions JOIN clean_trips ON file_id = old_id
), changes AS (
    SELECT *, 1 AS direction FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL
    SELECT *, -1 FROM (FROM old_rows EXCEPT ALL FROM new_rows)
)
SELECT batch_key, file_name, replaces, count(*) FILTER (direction = 1) AS added_rows,
    count(*) FILTER (direction = -1) AS removed_rows,
    coalesce(sum(direction * @amount(total_amount)), 0)::DOUBLE AS revenue_change
FROM revisions LEFT JOIN changes USING (new_id)
GROUP BY ALL

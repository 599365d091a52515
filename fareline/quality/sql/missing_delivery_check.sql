-- uses: sink_table_append
WITH counts AS (
    SELECT vendorid, CAST(@wall_clock(tpep_pickup_datetime) AS DATE) AS pickup_date, count(*) AS n
    FROM sink_table_append WHERE vendorid IS NOT NULL AND pickup_date IS NOT NULL GROUP BY ALL
), vendors AS (
    SELECT vendorid, median(n) AS usual FROM counts GROUP BY ALL
), expectations AS (
    SELECT own.vendorid, pickup_date, own.usual * sum(n) / sum(other.usual) AS expected_trips
    FROM counts JOIN vendors AS other USING (vendorid) JOIN vendors AS own ON own.vendorid <> other.vendorid
    GROUP BY own.vendorid, own.usual, pickup_date
)
SELECT vendorid, pickup_date, coalesce(n, 0) AS trips, expected_trips
FROM expectations LEFT JOIN counts USING (vendorid, pickup_date)
WHERE expected_trips >= 10 AND trips < 0.25 * expected_trips

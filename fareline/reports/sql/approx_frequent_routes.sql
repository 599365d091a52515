-- uses: parsed_trips
SELECT cell_x AS from_x, cell_y AS from_y, to_x, to_y, count(*) AS trips
FROM parsed_trips
WHERE cell_x IS NOT NULL AND to_x IS NOT NULL
GROUP BY cell_x, cell_y, to_x, to_y
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()

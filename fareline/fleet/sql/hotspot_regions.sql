WITH RECURSIVE dense AS (
    SELECT floor(pickup_longitude * 1000)::BIGINT AS block_x, floor(pickup_latitude * 1000)::BIGINT AS block_y,
        count(*) AS pickups
    FROM trip_records WHERE @valid_point(pickup_) GROUP BY block_x, block_y
    QUALIFY count(*) > 2 * avg(count(*)) OVER ()
), touches AS (
    SELECT [a.block_x, a.block_y] AS block, [b.block_x, b.block_y] AS neighbour
    FROM dense AS a JOIN dense AS b
        ON b.block_x BETWEEN a.block_x - 1 AND a.block_x + 1 AND b.block_y BETWEEN a.block_y - 1 AND a.block_y + 1
), reached AS (
    SELECT block AS origin, block FROM touches GROUP BY block HAVING block = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN touches USING (block) WHERE neighbour > origin
)
SELECT block_x, block_y, pickups, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_blocks,
    (sum(pickups) OVER (PARTITION BY region))::BIGINT AS region_pickups
FROM dense JOIN (SELECT block, min(origin) AS region FROM reached GROUP BY block) ON block = [block_x, block_y]

-- uses: pickups_by_hour
SELECT * FROM pickups_by_hour ORDER BY trips DESC, pickup_hour LIMIT 3

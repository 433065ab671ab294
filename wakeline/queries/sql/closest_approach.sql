-- uses: watched_ticks
SELECT pair_id, timestamp, sqrt(dx * dx + dy * dy) AS distance, x_coord, y_coord
FROM watched_ticks
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY dx * dx + dy * dy, timestamp) = 1

-- uses: watched_ticks
SELECT pair_id, min(timestamp) AS region_start_time, max(timestamp) AS region_end_time,
       min(x_coord) AS region_x_min, max(x_coord) AS region_x_max,
       min(y_coord) AS region_y_min, max(y_coord) AS region_y_max
FROM (SELECT *, timestamp - rank() OVER (PARTITION BY pair_id ORDER BY timestamp) AS run
      FROM watched_ticks WHERE is_close)
GROUP BY pair_id, run

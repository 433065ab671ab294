-- uses: close_samples
SELECT min(timestamp) AS region_start_time, max(timestamp) AS region_end_time,
       min(x_coord) AS region_x_min, max(x_coord) AS region_x_max,
       min(y_coord) AS region_y_min, max(y_coord) AS region_y_max
FROM (SELECT *, timestamp - rank() OVER (ORDER BY timestamp) AS run FROM close_samples)
GROUP BY run
ORDER BY 1

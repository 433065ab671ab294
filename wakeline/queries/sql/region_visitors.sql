-- uses: watch_requests, watched_pair_regions
WITH region_ticks AS (
    SELECT *, unnest(generate_series(region_start_time, region_end_time)) AS timestamp
    FROM watched_pair_regions JOIN watch_requests USING (pair_id)
)
SELECT pair_id, region_start_time, robot_id, count(*) AS visit_secs, min(timestamp) AS first_time
FROM region_ticks JOIN trajectories USING (timestamp)
WHERE robot_id NOT IN (robot_a, robot_b)
  AND x_coord BETWEEN region_x_min AND region_x_max
  AND y_coord BETWEEN region_y_min AND region_y_max
GROUP BY ALL

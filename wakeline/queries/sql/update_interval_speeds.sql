-- uses: append_positions, interval_paths
WITH steps AS (
    SELECT interval_id, robot_id, timestamp, is_new,
           x_coord - lag(x_coord) OVER track AS dx, y_coord - lag(y_coord) OVER track AS dy
    FROM (SELECT *, false AS is_new FROM trajectories
          UNION ALL BY NAME SELECT *, true AS is_new FROM append_positions)
    JOIN target_intervals ON timestamp BETWEEN start_time AND end_time
    WINDOW track AS (PARTITION BY interval_id, robot_id ORDER BY timestamp)
),
afresh AS (
    SELECT interval_id, robot_id, count(*) FILTER (is_new) AS new_samples,
           sum(sqrt(dx * dx + dy * dy)) / (max(timestamp) - min(timestamp)) AS new_speed
    FROM steps
    GROUP BY ALL
)
SELECT interval_id, robot_id, new_samples, avg_speed AS old_speed, new_speed,
       if(new_speed IS NULL, 'N/A', if(new_speed < 0.2, 'Yes', 'No')) AS is_slower
FROM afresh JOIN robots USING (robot_id) LEFT JOIN interval_paths USING (interval_id, robot_id)
WHERE new_samples > 0

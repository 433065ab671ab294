-- uses: load_robots, load_trajectories, load_intervals
WITH steps AS (
    SELECT interval_id, robot_id, timestamp,
           x_coord - lag(x_coord) OVER track AS dx, y_coord - lag(y_coord) OVER track AS dy
    FROM load_intervals JOIN load_trajectories ON timestamp BETWEEN start_time AND end_time
    WINDOW track AS (PARTITION BY interval_id, robot_id ORDER BY timestamp)
),
speeds AS (
    SELECT interval_id, robot_id,
           sum(sqrt(dx * dx + dy * dy)) / (max(timestamp) - min(timestamp)) AS avg_speed
    FROM steps
    GROUP BY ALL
)
SELECT interval_id, event_type, name AS robot_name, avg_speed,
       if(avg_speed IS NULL, 'N/A', if(avg_speed < 0.2, 'Yes', 'No')) AS is_slower
FROM (SELECT * FROM load_intervals, load_robots) LEFT JOIN speeds USING (interval_id, robot_id)

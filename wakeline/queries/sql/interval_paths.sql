-- The samples and speed of each robot in each interval in which it has a sample.
WITH steps AS (
    SELECT interval_id, robot_id, timestamp,
           x_coord - lag(x_coord) OVER track AS dx, y_coord - lag(y_coord) OVER track AS dy
    FROM target_intervals JOIN trajectories ON timestamp BETWEEN start_time AND end_time
    WINDOW track AS (PARTITION BY interval_id, robot_id ORDER BY timestamp)
)
SELECT interval_id, robot_id, count(*) AS samples,
       sum(sqrt(dx * dx + dy * dy)) / (max(timestamp) - min(timestamp)) AS avg_speed
FROM steps
GROUP BY ALL

-- uses: first_reports
WITH steps AS (
    SELECT interval_id, robot_id, timestamp,
           x_coord - lag(x_coord) OVER track AS dx, y_coord - lag(y_coord) OVER track AS dy
    FROM target_intervals JOIN first_reports ON timestamp BETWEEN start_time AND end_time
    WINDOW track AS (PARTITION BY interval_id, robot_id ORDER BY timestamp)
)
SELECT interval_id, name AS robot_name, count(*) AS samples,
       sum(sqrt(dx * dx + dy * dy)) / (max(timestamp) - min(timestamp)) AS avg_speed,
       if(avg_speed < 0.2, 'Yes', 'No') AS is_slower
FROM steps JOIN robots USING (robot_id)
GROUP BY interval_id, name
HAVING count(*) >= 2

-- Every sample with the step from the robot's previous one.
SELECT *, timestamp - prev_ts AS secs, x_coord - prev_x AS dx, y_coord - prev_y AS dy,
       sqrt(dx * dx + dy * dy) AS step_length, step_length / secs AS speed
FROM (SELECT robot_id, timestamp, x_coord, y_coord, lag(timestamp) OVER track AS prev_ts,
             lag(x_coord) OVER track AS prev_x, lag(y_coord) OVER track AS prev_y
      FROM trajectories
      WINDOW track AS (PARTITION BY robot_id ORDER BY timestamp))

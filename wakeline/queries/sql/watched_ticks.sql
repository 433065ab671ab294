-- The ticks at which both robots of a request have a sample.
-- uses: watch_requests
SELECT r.*, a.timestamp, a.x_coord, a.y_coord,
       a.x_coord - b.x_coord AS dx, a.y_coord - b.y_coord AS dy,
       greatest(abs(dx), abs(dy)) < threshold AS is_close
FROM watch_requests r
JOIN trajectories a ON a.robot_id = robot_a
JOIN trajectories b ON b.robot_id = robot_b AND b.timestamp = a.timestamp

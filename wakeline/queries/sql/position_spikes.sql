-- uses: sample_steps
SELECT a.robot_id, a.timestamp, a.x_coord, a.y_coord, a.speed AS speed_in, b.speed AS speed_out
FROM sample_steps a JOIN sample_steps b ON a.robot_id = b.robot_id AND a.timestamp = b.prev_ts
WHERE a.speed > 3 AND b.speed > 3
  AND sqrt((b.x_coord - a.prev_x) ** 2 + (b.y_coord - a.prev_y) ** 2) / (a.secs + b.secs) <= 3

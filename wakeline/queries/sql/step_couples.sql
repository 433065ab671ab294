-- The two steps between each three samples at consecutive ticks.
-- uses: sample_steps
SELECT b.robot_id, a.dx AS earlier_dx, a.dy AS earlier_dy, b.dx, b.dy
FROM sample_steps a JOIN sample_steps b ON a.robot_id = b.robot_id AND a.timestamp = b.prev_ts
WHERE a.secs = 1 AND b.secs = 1

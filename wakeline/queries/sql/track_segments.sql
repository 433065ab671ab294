-- uses: sample_steps
SELECT robot_id, timestamp, prev_ts, dx, dy, step_length, speed
FROM sample_steps
WHERE prev_ts IS NOT NULL

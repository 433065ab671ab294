-- uses: sample_steps
SELECT sum(step_length) AS total_distance, sum(secs)::BIGINT AS total_duration_segments
FROM sample_steps JOIN robots USING (robot_id)
WHERE name = 'Vexmoor' AND prev_ts >= 100 AND timestamp <= 50000000

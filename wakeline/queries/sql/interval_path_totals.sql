-- uses: sample_steps
SELECT interval_id, robot_id, sum(step_length) AS total_distance, sum(secs)::BIGINT AS total_secs
FROM target_intervals JOIN sample_steps ON prev_ts >= start_time AND timestamp <= end_time
GROUP BY ALL

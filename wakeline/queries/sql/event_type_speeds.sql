-- uses: sample_steps
WITH labelled AS (
    SELECT DISTINCT event_type, robot_id, timestamp, secs, step_length
    FROM target_intervals LEFT JOIN sample_steps ON prev_ts >= start_time AND timestamp <= end_time
)
SELECT event_type, count(robot_id) AS segments, count(DISTINCT robot_id) AS robot_count,
       coalesce(sum(step_length), 0) AS total_distance,
       coalesce(sum(secs), 0)::BIGINT AS total_secs,
       sum(step_length) / sum(secs) AS avg_speed
FROM labelled
GROUP BY event_type

-- uses: sample_steps
SELECT robot_id, name AS robot_name, count(timestamp) AS samples,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       last_time - first_time + 1 - samples AS missing_ticks,
       CASE WHEN samples > 0 THEN coalesce(sum(step_length), 0) END AS total_distance,
       sum(step_length) / sum(secs) AS avg_speed
FROM robots LEFT JOIN sample_steps USING (robot_id)
GROUP BY robot_id, name

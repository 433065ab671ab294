SELECT robot_id, count(*) AS samples, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM trajectories ANTI JOIN robots USING (robot_id)
GROUP BY robot_id

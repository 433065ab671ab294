-- uses: sample_steps
SELECT robot_id, min(prev_ts) AS start_time, max(timestamp) AS end_time, count(*) + 1 AS samples,
       sum(step_length) AS total_distance,
       arg_min(prev_x, timestamp) AS x_coord, arg_min(prev_y, timestamp) AS y_coord
FROM (SELECT *,
             count(*) FILTER (speed >= 0.2) OVER (PARTITION BY robot_id ORDER BY timestamp) AS spell
      FROM sample_steps)
WHERE speed < 0.2
GROUP BY robot_id, spell
HAVING sum(secs) >= 10

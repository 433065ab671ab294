-- uses: sample_steps
SELECT robot_id, timestamp - (timestamp % 60 + 60) % 60 AS minute_start, count(*) AS samples,
       avg(x_coord) AS mean_x, avg(y_coord) AS mean_y,
       arg_max(x_coord, timestamp) AS last_x, arg_max(y_coord, timestamp) AS last_y,
       coalesce(sum(step_length), 0) AS total_distance
FROM sample_steps
GROUP BY ALL

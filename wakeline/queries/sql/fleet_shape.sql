-- uses: sample_steps
SELECT timestamp, count(*) AS robot_count, avg(x_coord) AS centre_x, avg(y_coord) AS centre_y,
       sqrt(var_pop(x_coord) + var_pop(y_coord)) AS spread,
       count(*) FILTER (moves) AS movers,
       sqrt((avg(dx / step_length) FILTER (moves)) ** 2
            + (avg(dy / step_length) FILTER (moves)) ** 2) AS alignment
FROM (SELECT *, secs = 1 AND step_length > 0 AS moves FROM sample_steps)
GROUP BY timestamp

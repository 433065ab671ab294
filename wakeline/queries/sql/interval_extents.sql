-- uses: samples_in_intervals
SELECT interval_id, name AS robot_name, count(*) AS samples,
       min(x_coord) AS x_min, max(x_coord) AS x_max, min(y_coord) AS y_min, max(y_coord) AS y_max,
       sqrt((arg_max(x_coord, timestamp) - arg_min(x_coord, timestamp)) ** 2
            + (arg_max(y_coord, timestamp) - arg_min(y_coord, timestamp)) ** 2) AS displacement
FROM samples_in_intervals JOIN robots USING (robot_id)
GROUP BY interval_id, name

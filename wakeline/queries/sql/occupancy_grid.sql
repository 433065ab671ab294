SELECT floor(x_coord / 10)::BIGINT AS cell_x, floor(y_coord / 10)::BIGINT AS cell_y,
       count(*) AS samples, count(DISTINCT robot_id) AS robot_count,
       count(DISTINCT timestamp) AS occupied_secs
FROM trajectories
GROUP BY ALL

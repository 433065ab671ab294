SELECT name AS robot_name, max(x_coord) AS max_x_reached, min(x_coord) AS min_x_reached,
       max(y_coord) AS max_y_reached, min(y_coord) AS min_y_reached
FROM robots JOIN trajectories USING (robot_id)
GROUP BY name
ORDER BY name

SELECT now.robot_id, now.timestamp, now.x_coord AS x, now.y_coord AS y,
       before.x_coord AS px, before.y_coord AS py,
       now.x_coord - before.x_coord AS dx, now.y_coord - before.y_coord AS dy
FROM trajectories now
JOIN trajectories before ON now.robot_id = before.robot_id AND now.timestamp = before.timestamp + 1

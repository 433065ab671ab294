-- Each tick at which any two robots are close, with the position of the lower-numbered one.
SELECT timestamp, a.robot_id AS robot_a, b.robot_id AS robot_b, a.x_coord, a.y_coord
FROM trajectories a JOIN trajectories b USING (timestamp)
WHERE a.robot_id < b.robot_id
  AND greatest(abs(a.x_coord - b.x_coord), abs(a.y_coord - b.y_coord)) < 1

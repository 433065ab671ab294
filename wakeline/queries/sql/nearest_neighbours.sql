WITH in_range AS (
    SELECT a.robot_id, timestamp, b.robot_id AS other,
           (a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2 AS squared
    FROM trajectories a JOIN trajectories b USING (timestamp)
    WHERE a.robot_id != b.robot_id AND squared < 25
)
SELECT robot_id, timestamp, count(other) AS neighbours,
       first(other ORDER BY squared, other) AS nearest_id, sqrt(min(squared)) AS nearest_distance
FROM trajectories LEFT JOIN in_range USING (robot_id, timestamp)
GROUP BY robot_id, timestamp

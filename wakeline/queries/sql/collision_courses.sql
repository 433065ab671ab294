-- uses: adjacent_samples
WITH ahead AS (
    SELECT *, unnest(range(1, 6)) AS k FROM adjacent_samples
), warnings AS (
    SELECT timestamp, a.robot_id AS robot_a, b.robot_id AS robot_b, min(k) AS secs_to_contact
    FROM ahead a JOIN adjacent_samples b USING (timestamp)
    WHERE a.robot_id < b.robot_id AND NOT (abs(a.x - b.x) < 1 AND abs(a.y - b.y) < 1)
      AND abs((a.x + k * a.dx) - (b.x + k * b.dx)) < 1
      AND abs((a.y + k * a.dy) - (b.y + k * b.dy)) < 1
    GROUP BY ALL
), followed AS (
    SELECT *, timestamp + unnest(range(1, 6)) AS later FROM warnings
)
SELECT w.timestamp, robot_a, robot_b, secs_to_contact,
       min(later) FILTER (abs(a.x_coord - b.x_coord) < 1 AND abs(a.y_coord - b.y_coord) < 1)
           AS contact_time
FROM followed w
LEFT JOIN trajectories a ON a.robot_id = robot_a AND a.timestamp = later
LEFT JOIN trajectories b ON b.robot_id = robot_b AND b.timestamp = later
GROUP BY ALL

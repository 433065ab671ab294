-- uses: valid_reports
SELECT DISTINCT timestamp, a.robot_id AS robot_a, b.robot_id AS robot_b
FROM valid_reports a JOIN valid_reports b USING (timestamp)
WHERE a.robot_id < b.robot_id
  AND greatest(abs(a.x_coord - b.x_coord), abs(a.y_coord - b.y_coord)) < 1

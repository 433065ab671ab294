-- The valid report with the lowest id per robot and tick.
-- uses: valid_reports
SELECT report_id, robot_id, timestamp, x_coord, y_coord
FROM valid_reports
QUALIFY row_number() OVER (PARTITION BY robot_id, timestamp ORDER BY report_id) = 1

-- uses: valid_reports
SELECT robot_id, report_id, timestamp, x_coord, y_coord
FROM valid_reports
QUALIFY row_number() OVER (PARTITION BY robot_id ORDER BY timestamp DESC, report_id) = 1

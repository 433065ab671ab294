-- uses: extent_report
SELECT robot_name, max_y_reached, min_y_reached FROM extent_report ORDER BY robot_name

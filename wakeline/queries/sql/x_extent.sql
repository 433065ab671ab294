-- uses: extent_report
SELECT robot_name, max_x_reached, min_x_reached FROM extent_report ORDER BY robot_name

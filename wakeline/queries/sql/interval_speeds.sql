-- uses: interval_paths
SELECT interval_id, event_type, name AS robot_name, avg_speed,
       if(avg_speed IS NULL, 'N/A', if(avg_speed < 0.2, 'Yes', 'No')) AS is_slower
FROM (SELECT * FROM target_intervals, robots) LEFT JOIN interval_paths USING (interval_id, robot_id)
ORDER BY interval_id, robot_id

-- uses: interval_speeds
SELECT interval_id::VARCHAR AS interval_id, event_type, robot_name,
       coalesce(printf('%.4f', avg_speed), 'N/A (no movement/data)') AS avg_speed, is_slower
FROM interval_speeds

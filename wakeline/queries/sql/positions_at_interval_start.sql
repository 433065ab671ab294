SELECT interval_id, robot_id, timestamp, x_coord, y_coord, start_time - timestamp AS age_secs
FROM target_intervals JOIN trajectories ON timestamp BETWEEN start_time::HUGEINT - 60 AND start_time
QUALIFY row_number() OVER (PARTITION BY interval_id, robot_id ORDER BY timestamp DESC) = 1

SELECT interval_id, event_type, robot_id, timestamp, x_coord, y_coord
FROM target_intervals JOIN trajectories ON timestamp BETWEEN start_time AND end_time

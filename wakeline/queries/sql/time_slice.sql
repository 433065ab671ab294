SELECT robot_id, timestamp, x_coord, y_coord
FROM trajectories JOIN robots USING (robot_id)
WHERE name = 'Vexmoor' AND timestamp BETWEEN 200 AND 4200
ORDER BY timestamp

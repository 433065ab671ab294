-- uses: stream_track_files
SELECT robot_id, timestamp, 'duplicate' AS outcome, trajectory_id, x_coord, y_coord
FROM trajectories SEMI JOIN stream_track_files USING (robot_id, timestamp)
UNION ALL
SELECT robot_id, timestamp, 'added',
       (SELECT coalesce(max(trajectory_id), 0) FROM trajectories)
           + row_number() OVER (ORDER BY robot_id, timestamp),
       x_coord, y_coord
FROM stream_track_files ANTI JOIN trajectories USING (robot_id, timestamp)

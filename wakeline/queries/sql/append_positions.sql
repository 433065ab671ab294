-- uses: first_reports
SELECT (SELECT coalesce(max(trajectory_id), 0) FROM trajectories)
           + row_number() OVER (ORDER BY report_id) AS trajectory_id,
       robot_id, timestamp, x_coord, y_coord
FROM first_reports ANTI JOIN trajectories USING (robot_id, timestamp)

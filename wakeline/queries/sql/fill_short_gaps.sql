-- uses: sample_steps
SELECT robot_id, timestamp, x_coord, y_coord, false AS filled FROM trajectories
UNION ALL
SELECT robot_id, prev_ts + ahead, prev_x + dx * ahead / secs, prev_y + dy * ahead / secs, true
FROM (SELECT *, unnest(range(1, secs)) AS ahead FROM sample_steps WHERE secs BETWEEN 2 AND 11)

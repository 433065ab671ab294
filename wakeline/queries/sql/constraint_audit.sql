SELECT 'robots' AS table_name,
       unnest(['required columns', 'unique robot_id', 'unique name']) AS rule,
       unnest([count(*) FILTER (robot_id IS NULL OR name IS NULL),
               count(robot_id) - count(DISTINCT robot_id),
               count(name) - count(DISTINCT name)]) AS violations
FROM robots
UNION ALL
SELECT 'trajectories',
       unnest(['required columns', 'unique trajectory_id', 'unique robot_id, timestamp',
               'finite coordinates', 'registered robot']),
       unnest([count(*) FILTER (list_count([trajectory_id, robot_id, timestamp]) < 3
                                OR x_coord IS NULL OR y_coord IS NULL),
               count(trajectory_id) - count(DISTINCT trajectory_id),
               (SELECT count(*) - count(DISTINCT [robot_id, timestamp]) FROM trajectories
                WHERE robot_id IS NOT NULL AND timestamp IS NOT NULL),
               count(*) FILTER (NOT (isfinite(x_coord) AND isfinite(y_coord))),
               (SELECT count(robot_id) FROM trajectories ANTI JOIN robots USING (robot_id))])
FROM trajectories
UNION ALL
SELECT 'target_intervals',
       unnest(['required columns', 'unique interval_id']),
       unnest([count(*) FILTER (list_count([interval_id, start_time, end_time]) < 3),
               count(interval_id) - count(DISTINCT interval_id)])
FROM target_intervals

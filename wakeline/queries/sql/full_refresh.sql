-- uses: line_outcomes, load_robots, load_trajectories, load_intervals
WITH stored(table_name, row_count, min_id, max_id) AS (
    SELECT 'robots', count(*), min(robot_id), max(robot_id) FROM load_robots
    UNION ALL
    SELECT 'trajectories', count(*), min(trajectory_id), max(trajectory_id) FROM load_trajectories
    UNION ALL
    SELECT 'target_intervals', count(*), min(interval_id), max(interval_id) FROM load_intervals
)
SELECT *, (SELECT count(*) FROM line_outcomes
           WHERE kind = table_name AND reason != 'header') AS rejected_lines
FROM stored

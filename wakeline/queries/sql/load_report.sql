-- uses: line_outcomes, load_robots
WITH files AS (
    SELECT unnest(['robot.csv', 'target_interval.csv']) AS file_name
    UNION SELECT file_name FROM line_outcomes
    UNION SELECT 't' || robot_id || '.csv' FROM load_robots WHERE robot_id > 0
)
SELECT file_name, if(count(line_no) > 0, 'loaded', 'missing') AS status,
       count(line_no) AS line_count,
       count(line_no) FILTER (reason IS NULL) AS accepted,
       count(line_no) FILTER (reason != 'header') AS rejected
FROM files LEFT JOIN line_outcomes USING (file_name)
GROUP BY file_name

-- uses: first_reports
WITH pauses AS (
    SELECT robot_id, timestamp,
           timestamp - lag(timestamp) OVER (PARTITION BY robot_id ORDER BY timestamp) AS pause
    FROM first_reports
)
SELECT robot_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS reported_secs
FROM (SELECT *, count(*) FILTER (pause > 10) OVER (PARTITION BY robot_id ORDER BY timestamp) AS run
      FROM pauses)
GROUP BY robot_id, run

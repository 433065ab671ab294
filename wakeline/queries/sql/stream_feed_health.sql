-- uses: valid_reports
SELECT r.received_time - (r.received_time % 60 + 60) % 60 AS minute_start, count(*) AS reports,
       count(*) - count(v.report_id) AS invalid_reports, count(DISTINCT v.robot_id) AS robot_count,
       count(*) FILTER (v.received_time - v.timestamp > 60) AS late_reports,
       max(v.received_time - v.timestamp) AS max_delay
FROM (SELECT DISTINCT report_id, received_time FROM position_reports) r
LEFT JOIN (SELECT DISTINCT * FROM valid_reports) v ON v.report_id = r.report_id
GROUP BY ALL

-- uses: first_reports
SELECT report_id, robot_id, timestamp,
       CASE WHEN robot_id IS NULL OR timestamp IS NULL OR x_coord IS NULL OR y_coord IS NULL
            THEN 'missing'
            WHEN NOT (isfinite(x_coord) AND isfinite(y_coord)) THEN 'not_finite'
            ELSE 'duplicate' END AS reason,
       count(*) AS refused_rows
FROM (SELECT report_id, robot_id, timestamp, x_coord, y_coord FROM position_reports
      EXCEPT ALL SELECT * FROM first_reports)
GROUP BY ALL

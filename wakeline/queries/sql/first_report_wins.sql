-- uses: first_reports
SELECT row_number() OVER (ORDER BY report_id) AS trajectory_id, * FROM first_reports

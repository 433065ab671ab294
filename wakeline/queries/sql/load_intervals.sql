-- uses: checked_lines
SELECT row_number() OVER (ORDER BY line_no) AS interval_id,
       integers[1] AS start_time, integers[2] AS end_time, fields[3] AS event_type
FROM checked_lines
WHERE kind = 'target_intervals' AND reason IS NULL

-- uses: checked_lines
SELECT TRY_CAST(file_name[2:-5] AS BIGINT) AS robot_id, line_no AS timestamp,
       reals[1] AS x_coord, reals[2] AS y_coord
FROM checked_lines
WHERE kind = 'trajectories' AND reason IS NULL

-- uses: line_outcomes
SELECT integers[1] AS robot_id, fields[2] AS name
FROM line_outcomes
WHERE kind = 'robots' AND reason IS NULL

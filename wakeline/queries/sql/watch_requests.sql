-- The requests that name two different registered robots.
SELECT pair_id, a.robot_id AS robot_a, b.robot_id AS robot_b,
       if(threshold IS NULL OR isnan(threshold), 1, threshold) AS threshold
FROM watch_pairs JOIN robots a ON a.name = name_a JOIN robots b ON b.name = name_b
WHERE name_a != name_b

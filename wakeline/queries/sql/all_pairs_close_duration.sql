-- uses: fleet_contacts
SELECT robot_a, robot_b, a.name AS name_a, b.name AS name_b, count(*) AS close_secs,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM fleet_contacts JOIN robots a ON a.robot_id = robot_a JOIN robots b ON b.robot_id = robot_b
GROUP BY ALL

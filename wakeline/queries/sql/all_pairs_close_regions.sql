-- uses: fleet_contacts
SELECT robot_a, robot_b, min(timestamp) AS region_start_time, max(timestamp) AS region_end_time,
       min(x_coord) AS region_x_min, max(x_coord) AS region_x_max,
       min(y_coord) AS region_y_min, max(y_coord) AS region_y_max
FROM (SELECT *, timestamp - rank() OVER (PARTITION BY robot_a, robot_b ORDER BY timestamp) AS run
      FROM fleet_contacts)
GROUP BY robot_a, robot_b, run

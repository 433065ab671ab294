-- uses: load_robots, load_trajectories
WITH named AS (SELECT * FROM load_trajectories JOIN load_robots USING (robot_id)),
close_ticks AS (
    SELECT a.*, a.timestamp - row_number() OVER (ORDER BY a.timestamp) AS run
    FROM named a JOIN named b ON a.timestamp = b.timestamp
    WHERE a.name = 'Vexmoor' AND b.name = 'Quillop'
      AND greatest(abs(a.x_coord - b.x_coord), abs(a.y_coord - b.y_coord)) < 1
)
SELECT min(timestamp) AS region_start_time, max(timestamp) AS region_end_time,
       min(x_coord) AS region_x_min, max(x_coord) AS region_x_max,
       min(y_coord) AS region_y_min, max(y_coord) AS region_y_max
FROM close_ticks
GROUP BY run
ORDER BY 1

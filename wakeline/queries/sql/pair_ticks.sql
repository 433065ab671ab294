-- The ticks at which both robots under study have a sample, and their greater offset.
WITH named AS (SELECT * FROM trajectories JOIN robots USING (robot_id))
SELECT timestamp, a.x_coord, a.y_coord, b.x_coord AS other_x, b.y_coord AS other_y,
       greatest(abs(a.x_coord - b.x_coord), abs(a.y_coord - b.y_coord)) AS gap
FROM named a JOIN named b USING (timestamp)
WHERE a.name = 'Vexmoor' AND b.name = 'Quillop'

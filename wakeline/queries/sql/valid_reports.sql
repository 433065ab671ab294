-- The reports that are complete and finite, with repeats.
SELECT *
FROM position_reports
WHERE robot_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(x_coord) AND isfinite(y_coord)

-- uses: valid_reports
WITH latest AS (
    SELECT * FROM valid_reports
    QUALIFY row_number() OVER (PARTITION BY robot_id, timestamp ORDER BY report_id DESC) = 1
)
SELECT robot_id, timestamp,
       coalesce(r.x_coord, t.x_coord) AS x_coord, coalesce(r.y_coord, t.y_coord) AS y_coord,
       CASE WHEN t.trajectory_id IS NULL THEN 'inserted'
            WHEN r.x_coord != t.x_coord OR r.y_coord != t.y_coord THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM trajectories t FULL JOIN latest r USING (robot_id, timestamp)

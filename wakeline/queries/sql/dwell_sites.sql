-- uses: sample_steps
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(x_coord / 2)::BIGINT AS cell_x, floor(y_coord / 2)::BIGINT AS cell_y,
           count(*) AS slow_samples
    FROM sample_steps
    WHERE secs = 1 AND step_length < 0.2
    GROUP BY ALL
    HAVING count(*) >= 60
),
reach(cell_x, cell_y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] FROM dense
    UNION
    SELECT d.cell_x, d.cell_y, origin
    FROM reach r JOIN dense d ON abs(r.cell_x - d.cell_x) <= 1 AND abs(r.cell_y - d.cell_y) <= 1
)
SELECT cell_x, cell_y, slow_samples, min(origin)[1] AS site_x, min(origin)[2] AS site_y,
       count(*) AS site_cells
FROM dense JOIN reach USING (cell_x, cell_y)
GROUP BY cell_x, cell_y, slow_samples

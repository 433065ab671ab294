-- uses: fleet_contacts
WITH cells AS (
    SELECT floor(x_coord / 10)::BIGINT AS cell_x, floor(y_coord / 10)::BIGINT AS cell_y,
           count(*) AS pair_secs, count(DISTINCT (robot_a, robot_b)) AS pair_count
    FROM fleet_contacts
    GROUP BY ALL
)
SELECT cell_x, cell_y, row_number() OVER (ORDER BY pair_secs DESC, cell_x, cell_y) AS hotspot_rank,
       pair_secs, pair_count
FROM cells
QUALIFY hotspot_rank <= 100

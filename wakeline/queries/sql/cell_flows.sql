-- uses: sample_steps
WITH flows AS (
    SELECT floor(prev_x / 10)::BIGINT AS from_x, floor(prev_y / 10)::BIGINT AS from_y,
           floor(x_coord / 10)::BIGINT AS to_x, floor(y_coord / 10)::BIGINT AS to_y,
           count(*) AS moves, count(DISTINCT robot_id) AS robot_count
    FROM sample_steps
    WHERE from_x != to_x OR from_y != to_y
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_x, from_y) AS share FROM flows

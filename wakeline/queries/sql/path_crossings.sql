-- uses: adjacent_samples
WITH moves AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS size FROM adjacent_samples WHERE dx != 0 OR dy != 0
), shifted AS (
    SELECT *, timestamp + unnest(range(-10, 11)) AS other_tick FROM moves
), sides AS (
    SELECT a, b,
           (b.dx * (a.py - b.py) - b.dy * (a.px - b.px)) / b.size AS a0,
           (b.dx * (a.y - b.py) - b.dy * (a.x - b.px)) / b.size AS a1,
           (a.dx * (b.py - a.py) - a.dy * (b.px - a.px)) / a.size AS b0,
           (a.dx * (b.y - a.py) - a.dy * (b.x - a.px)) / a.size AS b1
    FROM shifted a JOIN moves b ON a.other_tick = b.timestamp AND a.robot_id < b.robot_id
)
SELECT a.robot_id AS robot_a, b.robot_id AS robot_b,
       a.timestamp - 1 AS time_a, b.timestamp - 1 AS time_b,
       a.px + a.dx * a0 / (a0 - a1) AS x_coord, a.py + a.dy * a0 / (a0 - a1) AS y_coord,
       b.timestamp - a.timestamp + b0 / (b0 - b1) - a0 / (a0 - a1) AS gap_secs
FROM sides
WHERE a0 * a1 < 0 AND b0 * b1 < 0 AND least(abs(a0), abs(a1), abs(b0), abs(b1)) > 1e-9

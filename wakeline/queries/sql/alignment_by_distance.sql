-- uses: adjacent_samples
WITH moves AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS size FROM adjacent_samples WHERE dx != 0 OR dy != 0
), pairs AS (
    SELECT sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS apart,
           sqrt((a.px - b.px) * (a.px - b.px) + (a.py - b.py) * (a.py - b.py)) AS was_apart,
           (a.dx * b.dx + a.dy * b.dy) / (a.size * b.size) AS cosine
    FROM moves a JOIN moves b USING (timestamp)
    WHERE a.robot_id < b.robot_id
)
SELECT ring, count(apart) AS couples, avg(cosine) AS alignment,
       avg(was_apart - apart) AS approach_speed
FROM range(20) AS rings(ring) LEFT JOIN pairs ON floor(apart) = ring
GROUP BY ring

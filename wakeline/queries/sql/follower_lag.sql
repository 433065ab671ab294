-- uses: watch_requests
WITH shifted AS MATERIALIZED (
    SELECT pair_id, threshold, robot_b AS robot_id, timestamp + delay AS timestamp, delay,
           x_coord, y_coord
    FROM watch_requests JOIN trajectories ON robot_id = robot_a, range(-10, 11) AS delays(delay)
),
counts AS (
    SELECT pair_id, delay, count(*) AS secs
    FROM shifted a JOIN trajectories b USING (robot_id, timestamp)
    WHERE greatest(abs(a.x_coord - b.x_coord), abs(a.y_coord - b.y_coord)) < threshold
    GROUP BY ALL
)
SELECT pair_id, first(delay ORDER BY secs DESC, abs(delay), delay DESC) AS best_lag,
       max(secs) AS matched_secs, max(if(delay = 0, secs, 0)) AS close_secs
FROM counts
GROUP BY pair_id

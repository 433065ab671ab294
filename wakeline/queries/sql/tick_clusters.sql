-- uses: fleet_contacts
WITH RECURSIVE links AS MATERIALIZED (
    SELECT timestamp, unnest([robot_a, robot_b]) AS robot_id, unnest([robot_b, robot_a]) AS other
    FROM fleet_contacts
),
reach(timestamp, robot_id, origin) AS (
    SELECT timestamp, robot_id, robot_id FROM links
    UNION
    SELECT timestamp, other, origin FROM reach JOIN links USING (timestamp, robot_id)
)
SELECT timestamp, cluster_id, count(*) AS robot_count,
       min(x_coord) AS x_min, max(x_coord) AS x_max, min(y_coord) AS y_min, max(y_coord) AS y_max
FROM (SELECT timestamp, robot_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
JOIN trajectories USING (timestamp, robot_id)
GROUP BY timestamp, cluster_id

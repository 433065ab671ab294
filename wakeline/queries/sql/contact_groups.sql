-- uses: fleet_contacts
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([robot_a, robot_b]) AS robot_id, unnest([robot_b, robot_a]) AS other
    FROM fleet_contacts
),
reach(robot_id, origin) AS (
    SELECT DISTINCT robot_id, robot_id FROM trajectories
    UNION
    SELECT other, origin FROM reach JOIN links USING (robot_id) WHERE origin < other
)
SELECT robot_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY robot_id

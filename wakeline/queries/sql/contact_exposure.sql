-- uses: fleet_contacts
WITH mutual AS (
    SELECT timestamp, unnest([robot_a, robot_b]) AS robot_id, unnest([robot_b, robot_a]) AS partner
    FROM fleet_contacts
),
registered AS (
    SELECT *, count(*) OVER (PARTITION BY robot_id, partner) AS secs
    FROM mutual
    WHERE partner IN (SELECT robot_id FROM robots)
)
SELECT robot_id, name AS robot_name, count(DISTINCT partner) AS partners,
       count(DISTINCT timestamp) AS contact_secs, count(partner) AS pair_secs,
       first(partner ORDER BY secs DESC, partner) AS top_partner,
       coalesce(max(secs), 0) AS top_partner_secs
FROM robots LEFT JOIN registered USING (robot_id)
GROUP BY robot_id, name

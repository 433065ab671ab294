-- uses: fleet_contacts, sample_steps
WITH accompanied AS (
    SELECT DISTINCT unnest([robot_a, robot_b]) AS robot_id, timestamp AS prev_ts, true AS in_contact
    FROM fleet_contacts
)
SELECT robot_id,
       sum(if(in_contact, secs, 0))::BIGINT AS contact_secs,
       sum(if(in_contact, 0, secs))::BIGINT AS free_secs,
       sum(step_length) FILTER (in_contact) / contact_secs AS contact_speed,
       sum(step_length) FILTER (in_contact IS NULL) / free_secs AS free_speed
FROM sample_steps LEFT JOIN accompanied USING (robot_id, prev_ts)
WHERE prev_ts IS NOT NULL
GROUP BY robot_id

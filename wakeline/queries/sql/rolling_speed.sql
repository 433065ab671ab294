-- uses: sample_steps
WITH windows AS (
    SELECT robot_id, timestamp AS window_end,
           unnest(range(timestamp - 30, timestamp + 1)) AS timestamp
    FROM trajectories
)
SELECT robot_id, window_end AS timestamp, count(*) AS window_samples,
       sum(step_length ORDER BY prev_ts) FILTER (prev_ts >= window_end - 30)
           / (window_end - min(windows.timestamp)) AS avg_speed,
       if(avg_speed IS NULL, 'N/A', if(avg_speed < 0.2, 'Yes', 'No')) AS is_slower
FROM windows JOIN sample_steps USING (robot_id, timestamp)
GROUP BY robot_id, window_end

-- uses: sample_steps
WITH phases AS (
    SELECT interval_id, event_type, unnest(['before', 'during', 'after']) AS phase,
           unnest([start_time::HUGEINT - 60, start_time, end_time]) AS first_tick,
           unnest([start_time, end_time, end_time::HUGEINT + 60]) AS last_tick
    FROM target_intervals
),
speeds AS (
    SELECT interval_id, robot_id, event_type, phase, sum(step_length) / sum(secs) AS speed
    FROM phases JOIN sample_steps ON prev_ts >= first_tick AND timestamp <= last_tick
    GROUP BY ALL
)
SELECT interval_id, robot_id, event_type,
       max(speed) FILTER (phase = 'before') AS speed_before,
       max(speed) FILTER (phase = 'during') AS speed_during,
       max(speed) FILTER (phase = 'after') AS speed_after
FROM speeds
GROUP BY ALL
HAVING speed_during IS NOT NULL

-- uses: sample_steps
SELECT robot_id, prev_ts + 1 AS gap_start, timestamp - 1 AS gap_end, secs - 1 AS missing_ticks,
       step_length AS jump_distance
FROM sample_steps
WHERE secs > 1

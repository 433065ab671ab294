-- uses: all_pairs_close_regions
SELECT interval_id, event_type, count(robot_a) AS encounters,
       count(*) FILTER (region_start_time >= start_time) AS encounters_begun,
       count(DISTINCT robot_a || ',' || robot_b) AS pair_count,
       coalesce(sum(least(end_time, region_end_time) - greatest(start_time, region_start_time) + 1)
                    FILTER (robot_a IS NOT NULL), 0)::BIGINT AS pair_secs
FROM target_intervals
LEFT JOIN all_pairs_close_regions
       ON greatest(start_time, region_start_time) <= least(end_time, region_end_time)
GROUP BY interval_id, event_type

-- uses: close_regions, close_duration, interval_speeds
SELECT (SELECT count(*) FROM close_regions) AS region_count,
       (SELECT coalesce(sum(region_end_time - region_start_time + 1), 0)::BIGINT
        FROM close_regions) AS region_secs,
       (SELECT * FROM close_duration) AS total_close_duration_secs,
       count(*) FILTER (is_slower = 'Yes') AS slow_rows,
       count(*) FILTER (is_slower = 'No') AS not_slow_rows,
       count(*) FILTER (is_slower = 'N/A') AS no_data_rows
FROM interval_speeds

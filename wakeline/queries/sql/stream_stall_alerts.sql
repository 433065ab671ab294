-- uses: valid_reports
SELECT robot_id, window_start, count(DISTINCT timestamp) AS reported_secs,
       max(x_coord) - min(x_coord) AS x_range, max(y_coord) - min(y_coord) AS y_range
FROM (SELECT *, timestamp - (timestamp % 15 + 15) % 15 - unnest([0, 15]) AS window_start
      FROM valid_reports)
GROUP BY robot_id, window_start
HAVING reported_secs >= 15 AND x_range < 1 AND y_range < 1

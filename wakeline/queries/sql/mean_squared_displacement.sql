SELECT a.robot_id, lag_secs, count(*) AS couples,
       avg((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS mean_squared
FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32, 64]::BIGINT[]) AS lag_secs FROM trajectories) a
JOIN trajectories b ON b.robot_id = a.robot_id AND b.timestamp = a.timestamp + lag_secs
GROUP BY ALL

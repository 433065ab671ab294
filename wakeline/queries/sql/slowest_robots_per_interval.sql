-- uses: interval_paths
SELECT interval_id,
       row_number() OVER (PARTITION BY interval_id
                          ORDER BY round(avg_speed, 9), robot_id) AS slow_rank,
       robot_id, name AS robot_name, avg_speed
FROM interval_paths JOIN robots USING (robot_id)
WHERE samples >= 2
QUALIFY slow_rank <= 5

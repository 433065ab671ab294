-- uses: step_couples
SELECT robot_id, count(*) AS triples,
       count(*) FILTER (dx * earlier_dx + dy * earlier_dy < 0) AS sharp_turns,
       avg(acceleration) AS mean_acceleration, max(acceleration) AS max_acceleration
FROM (SELECT *, sqrt((dx - earlier_dx) ** 2 + (dy - earlier_dy) ** 2) AS acceleration
      FROM step_couples)
GROUP BY robot_id

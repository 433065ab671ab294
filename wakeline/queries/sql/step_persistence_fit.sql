-- uses: step_couples
WITH fitted AS (
    SELECT *, sum(dx * earlier_dx + dy * earlier_dy) OVER robot
                  / nullif(sum(earlier_dx ** 2 + earlier_dy ** 2) OVER robot, 0) AS factor
    FROM step_couples
    WINDOW robot AS (PARTITION BY robot_id)
)
SELECT robot_id, count(*) AS examples, min(factor) AS persistence,
       sqrt(avg((dx - factor * earlier_dx) ** 2 + (dy - factor * earlier_dy) ** 2)) AS rms_error
FROM fitted
GROUP BY robot_id
HAVING count(*) >= 10

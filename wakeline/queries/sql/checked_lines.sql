-- Every line of the recording with its number, its fields and the first reason to refuse it.
WITH lines AS (
    SELECT 'robot.csv' AS file_name, 'robots' AS kind, byte_offset, raw_line FROM robot_lines
    UNION ALL
    SELECT 'target_interval.csv', 'target_intervals', byte_offset, raw_line FROM interval_lines
    UNION ALL
    SELECT file_name, 'trajectories', byte_offset, raw_line
    FROM track_lines
    WHERE regexp_full_match(file_name, 't[1-9][0-9]*\.csv')
      AND TRY_CAST(file_name[2:-5] AS BIGINT) IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no FROM lines
),
cleaned AS (
    SELECT file_name, kind, line_no,
           regexp_replace(
               if(line_no = 1 AND raw_line[1] = chr(65279), raw_line[2:], raw_line),
               '\r$', '') AS raw
    FROM numbered
),
split AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM cleaned
),
converted AS (
    SELECT *,
           [CASE WHEN regexp_full_match(field, '[ \t]*[+-]?[0-9]+[ \t]*')
                 THEN TRY_CAST(field AS BIGINT) END FOR field IN fields] AS integers,
           [CASE WHEN regexp_full_match(field, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
                      AND isfinite(TRY_CAST(field AS DOUBLE))
                 THEN TRY_CAST(field AS DOUBLE) END FOR field IN fields] AS reals
    FROM split
)
SELECT *,
       CASE WHEN kind = 'target_intervals' AND line_no = 1 THEN 'header'
            WHEN raw = '' THEN 'empty'
            WHEN len(fields) != if(kind = 'target_intervals', 3, 2) THEN 'field_count'
            WHEN CASE kind WHEN 'robots' THEN integers[1] IS NULL
                           WHEN 'trajectories' THEN reals[1] IS NULL OR reals[2] IS NULL
                           ELSE integers[1] IS NULL OR integers[2] IS NULL END THEN 'conversion'
       END AS reason
FROM converted

-- The checked lines after reading the robot list in order to find its duplicates.
-- uses: checked_lines
WITH RECURSIVE claims AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY line_no) AS turn, line_no,
           integers[1] AS id, fields[2] AS name
    FROM checked_lines
    WHERE kind = 'robots' AND reason IS NULL
),
reading(turn, line_no, clashes, ids, names) AS (
    SELECT 0::BIGINT, 0::BIGINT, false, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT turn, line_no, clashes,
           if(clashes, ids, list_append(ids, id)), if(clashes, names, list_append(names, name))
    FROM (SELECT c.*, r.ids, r.names,
                 list_contains(r.ids, c.id) OR list_contains(r.names, c.name) AS clashes
          FROM reading r JOIN claims c ON c.turn = r.turn + 1)
)
SELECT * REPLACE (
    if(kind = 'robots' AND line_no IN (SELECT line_no FROM reading WHERE clashes),
       'duplicate', reason) AS reason)
FROM checked_lines

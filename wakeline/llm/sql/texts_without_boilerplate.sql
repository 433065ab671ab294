WITH sited AS (
    SELECT doc_id, text, arg_min(source, md5(source || text)) OVER (PARTITION BY text) AS site
    FROM documents
), lines AS (
    SELECT doc_id, site,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM sited
), judged AS (
    SELECT *, trim(line, E' \t\r') <> ''
              AND count(DISTINCT site) OVER (PARTITION BY trim(line, E' \t\r')) >= 5 AS goes
    FROM lines
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS removed_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)

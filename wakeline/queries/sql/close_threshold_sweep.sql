-- uses: pair_ticks
WITH thresholds AS (SELECT unnest([0.25, 0.5, 1, 2, 4]::DOUBLE[]) AS threshold),
runs AS (
    SELECT threshold, count(*) AS secs
    FROM (SELECT *, timestamp - rank() OVER (PARTITION BY threshold ORDER BY timestamp) AS run
          FROM thresholds JOIN pair_ticks ON gap < threshold)
    GROUP BY threshold, run
)
SELECT threshold, coalesce(sum(secs), 0)::BIGINT AS close_secs, count(secs) AS region_count,
       coalesce(max(secs), 0) AS longest_secs
FROM thresholds LEFT JOIN runs USING (threshold)
GROUP BY threshold

-- uses: watched_ticks
SELECT pair_id, count(timestamp) AS shared_secs, count(*) FILTER (is_close) AS close_secs,
       close_secs / nullif(shared_secs, 0) AS close_share
FROM watch_pairs LEFT JOIN watched_ticks USING (pair_id)
GROUP BY pair_id

-- uses: pair_ticks
SELECT * EXCLUDE (gap) FROM pair_ticks WHERE gap < 1

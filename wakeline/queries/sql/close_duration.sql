-- uses: close_samples
SELECT count(*) AS total_close_duration_secs FROM close_samples

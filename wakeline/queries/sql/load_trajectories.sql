-- uses: stream_track_files
SELECT row_number() OVER (ORDER BY robot_id, timestamp) AS trajectory_id, *
FROM stream_track_files

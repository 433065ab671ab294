-- uses: occupancy_grid
SELECT cell_x, cell_y, samples AS estimated_samples
FROM occupancy_grid
WHERE 200 * samples >= (SELECT count(*) FROM trajectories)

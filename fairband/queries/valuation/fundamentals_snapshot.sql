-- The snapshot of the run date.
-- uses: assemble_snapshot
SELECT * FROM assemble_snapshot WHERE date = DATE '2024-06-21'

-- The snapshot table after a backfill.
-- uses: assemble_snapshot
SELECT * FROM assemble_snapshot

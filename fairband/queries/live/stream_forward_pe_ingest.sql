-- The history once all pages have arrived.
-- uses: updated_forward_pe
SELECT * FROM updated_forward_pe

-- The stored history after loading one ticker's pages.
-- uses: newest_page_values, compact_forward_pe
SELECT ticker, date, coalesce(p.forward_pe, h.forward_pe) AS forward_pe,
       p.forward_pe IS NOT NULL AS refreshed
FROM (FROM newest_page_values WHERE ticker = 'ZZVQ') p
FULL JOIN compact_forward_pe h USING (ticker, date)

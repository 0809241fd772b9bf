-- One ticker's compacted forward P/E history.
-- uses: compact_forward_pe
SELECT ticker, date, forward_pe FROM compact_forward_pe WHERE ticker = 'ZZVQ'

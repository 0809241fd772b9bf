-- Every quote's expected growth and forward PEG.
-- uses: scan_quote_info
SELECT ticker, date,
       CASE WHEN trailing_eps > 0 THEN (forward_eps - trailing_eps) / trailing_eps END
         AS eps_growth,
       CASE WHEN eps_growth > 0 THEN forward_pe / (100 * eps_growth) END AS peg_ratio,
       trailing_peg_ratio
FROM scan_quote_info

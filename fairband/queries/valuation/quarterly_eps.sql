-- Each quarter's earnings per share.
-- uses: align_statements
SELECT ticker, period_end, net_income / nullif(shares, 0) AS eps FROM align_statements

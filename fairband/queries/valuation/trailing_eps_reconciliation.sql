-- Each quote's trailing EPS against the latest four quarters, in the shares of its day.
-- uses: scan_quote_info, fx_rates_to_usd, ttm_eps, current_actions
WITH quoted AS (
  SELECT q.ticker, date, currency, trailing_eps AS vendor_eps, period_end
  FROM scan_quote_info q ASOF LEFT JOIN ttm_eps t ON t.ticker = q.ticker AND period_end <= date
), quarters AS (
  SELECT ticker, date, e.period_end, eps
  FROM quoted q JOIN quarterly_eps e USING (ticker)
  WHERE e.period_end <= q.period_end
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY e.period_end DESC) <= 4
), restated AS (
  SELECT q.ticker, date, eps * coalesce(product(ratio), 1) AS eps
  FROM quarters q
  LEFT JOIN current_actions a ON a.ticker = q.ticker AND kind = 'split'
    AND effective_date > period_end AND effective_date <= date
  GROUP BY q.ticker, date, period_end, eps
)
SELECT quoted.*, statement_eps, statement_eps * rate AS statement_eps_usd,
       CASE WHEN vendor_eps IS NULL OR statement_eps IS NULL THEN 'missing'
            WHEN round(abs(statement_eps - vendor_eps) - 0.2 * abs(vendor_eps), 8) <= 0
              THEN 'agrees'
            WHEN round(abs(statement_eps_usd - vendor_eps) - 0.2 * abs(vendor_eps), 8) <= 0
              THEN 'currency'
            ELSE 'differs' END AS status
FROM quoted
JOIN fx_rates_to_usd USING (currency, date)
LEFT JOIN (SELECT ticker, date, sum(eps) AS statement_eps FROM restated GROUP BY ALL)
  USING (ticker, date)

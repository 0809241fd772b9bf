-- The true counts that approx_feed_coverage estimates.
SELECT period, count(*) AS deliveries, count(DISTINCT ticker) AS tickers,
       count(DISTINCT (ticker, bar_date)) AS bars
FROM daily_bars, unnest([strftime(bar_date, '%Y-%m'), strftime(bar_date, '%Y'), 'all']) p(period)
GROUP BY period

-- Fetched, failed and blocked pages per UTC hour.
-- uses: page_tables
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS pages,
       count(*) FILTER (p.failed) AS failed, count(*) FILTER (p.blocked) AS blocked,
       4 * count(*) FILTER (p.failed OR p.blocked) > count(*) AS alert
FROM page_tables p GROUP BY hour_start

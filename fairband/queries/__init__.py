"""Predefined queries. Each takes a SparkSession and the feed directory, and returns a DataFrame.

A query that runs a job writes to a new warehouse in the shared directory and reads the result back.
To persist the output, call the job in :mod:`fairband.plans` with your own warehouse.

The ``.sql`` file next to a query is an independent reference implementation for DuckDB. The tests
check that both produce the same result.
"""

from datetime import date

# Default run date for the daily queries, which run in the evening.
RUN_DATE = date(2024, 6, 21)
# The following Monday, used as the default as-of date for restated histories.
VIEW_DATE = date(2024, 6, 24)

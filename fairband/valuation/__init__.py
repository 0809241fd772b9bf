"""Estimate a price band for each stock from financial statements, quotes and analyst estimates."""

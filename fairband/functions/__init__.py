"""Column expressions for numbers, text, dates and valuation metrics."""

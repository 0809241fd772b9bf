"""Statistical models over the factors and fundamentals of all tickers."""

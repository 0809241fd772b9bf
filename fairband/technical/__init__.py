"""Technical indicators and ranked signals for each trading session, computed from daily bars."""

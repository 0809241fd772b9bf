"""Pure-Python reference indicators over one ticker's closes (oldest first, None where missing)."""

from __future__ import annotations

from statistics import fmean, median, pstdev, stdev


def drop_nulls(values):
    return [value for value in values if value is not None]


def window_return(closes, length):
    if len(closes) < length or None in (closes[-1], closes[-length]):
        return None
    return (closes[-1] - closes[-length]) / closes[-length]


def recent_returns(closes, length, count):
    end_indices = range(max(len(closes) - count, 0), len(closes))
    return [window_return(closes[: end + 1], length) for end in end_indices]


def rsi(closes, length=14):
    window = closes[-length:]
    changes = [b - a for a, b in zip(window, window[1:]) if None not in (a, b)]
    gains = sum(c for c in changes if c > 0)
    losses = -sum(c for c in changes if c < 0)
    return 100 * gains / (gains + losses) if gains + losses >= 1e-9 else None


def upper_band(closes, length=14, k=1.8):
    window = drop_nulls(closes[-length:])
    return fmean(window) + k * pstdev(window) if window else None


def reversion_score(closes, return_length=10, length=120):
    returns = recent_returns(closes, return_length, length)
    valid_returns = drop_nulls(returns)
    if returns[-1] is None or len(valid_returns) < 2 or stdev(valid_returns) < 1e-9:
        return None
    return (returns[-1] - fmean(valid_returns)) / stdev(valid_returns)


def truncated_ema(values, span):
    weights = [(1 - 2 / (span + 1)) ** lag for lag in range(span)]
    return sum(w * v for w, v in zip(weights, reversed(values))) / sum(weights)


def truncated_macd(closes, fast=12, slow=26, signal=9):
    window = closes[-(slow + signal - 1) :]
    if len(drop_nulls(window)) < slow + signal - 1:
        return None
    prefixes = [window[:end] for end in range(slow, len(window) + 1)]
    macd_line = [
        truncated_ema(prefix, fast) - truncated_ema(prefix, slow) for prefix in prefixes
    ]
    return truncated_ema(macd_line, signal)


def seeded_ema_series(values, span):
    averages = [fmean(values[:span])]
    for value in values[span:]:
        averages.append(averages[-1] + 2 * (value - averages[-1]) / (span + 1))
    return averages


def recursive_macd(closes, fast=12, slow=26, signal=9):
    """Return the MACD and signal lines, starting at the first close where both are defined."""
    fast_ema = seeded_ema_series(closes[slow - fast :], fast)
    slow_ema = seeded_ema_series(closes, slow)
    macd_line = [a - b for a, b in zip(fast_ema, slow_ema)]
    return macd_line[signal - 1 :], seeded_ema_series(macd_line, signal)


def seeded_macd(closes, length=120, fast=12, slow=26, signal=9):
    window = closes[-length:]
    while window and window[0] is None:
        window = window[1:]
    if None in window or len(window) < slow + signal - 1:
        return None
    return recursive_macd(window, fast, slow, signal)[1][-1]


def max_drawdown(closes, length=60):
    window = drop_nulls(closes[-length:])
    return max(
        (1 - c / max(window[: i + 1]) for i, c in enumerate(window)), default=None
    )


def median_return(closes, length=20):
    valid_returns = drop_nulls(recent_returns(closes, 10, length))
    return median(valid_returns) if valid_returns else None

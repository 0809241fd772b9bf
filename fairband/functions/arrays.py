"""Statistics over numeric array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_compact, expr, lit, struct


def array_sum(values: Column) -> Column:
    """Return the sum of the non-null elements, or zero if there are none."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, value: acc + value)


def apply_to_moments(values: Column, finish: Callable[[Column], Column]) -> Column:
    """Compute the moments of the non-null elements and apply ``finish`` to them.

    ``finish`` receives a struct with ``n`` (count), ``mean`` and ``squares`` (sum of squared
    deviations from the mean). Welford's algorithm keeps ``squares`` exact for a constant series.
    """

    def update(acc: Column, value: Column) -> Column:
        n, delta = acc["n"] + 1, value - acc["mean"]
        return struct(
            n.alias("n"),
            (acc["mean"] + delta / n).alias("mean"),
            (acc["squares"] + delta * delta * acc["n"] / n).alias("squares"),
        )

    initial_state = expr("struct(0 AS n, 0D AS mean, 0D AS squares)")
    return aggregate(array_compact(values), initial_state, update, finish)

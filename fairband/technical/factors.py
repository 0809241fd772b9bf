"""Technical factors computed over the session grid.

Window lengths count closes, not price changes. Each window ends at the previous session's close.

Each factor has two equivalent implementations. Historical runs use window functions partitioned by
ticker. Daily runs need only the last row, so they collect its closes into an array and evaluate the
factor once, instead of also evaluating it on a hundred warm-up rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from fairband.functions.arrays import apply_to_moments, array_sum
from fairband.functions.numbers import FLOAT_TOLERANCE
from fairband.operators.trailing import with_trailing_moments


@dataclass(frozen=True)
class Factor:
    """A computation over a ticker's last ``sessions`` rows, including the current row.

    ``add_to(grid_df, name)`` adds the factor to every row; temporary columns start with an
    underscore and are dropped afterwards. The optional ``of_window(closes, volumes)`` computes a
    single value from adjusted arrays, ordered newest first with nulls for missing bars.

    A factor with ``parts`` returns a struct, which is flattened into ``<name>_<part>`` columns.
    """

    sessions: int
    add_to: Callable[[DataFrame, str], DataFrame]
    of_window: Callable[[Column, Column], Column] | None = None
    parts: tuple[str, ...] = ()

    def columns(self, name: str) -> list[str]:
        """Return the output column names for a factor called ``name``."""
        return [f"{name}_{part}" for part in self.parts] or [name]


def with_factors(grid_df: DataFrame, factors: Mapping[str, Factor]) -> DataFrame:
    """Add the given factors to every row, reusing the grid's partitioning by ticker."""
    for name, factor in factors.items():
        grid_df = factor.add_to(grid_df, name)
    return _flatten_factors(
        grid_df.drop(*[name for name in grid_df.columns if name.startswith("_")]),
        factors,
    )


def compute_session_factors(
    grid_df: DataFrame, factors: Mapping[str, Factor], session: date
) -> DataFrame:
    """Compute the factors for the last ``session`` of a grid limited to their warm-up period."""
    row_struct = struct(
        "session_no", "date", "close", "volume", "price_scale", "share_scale"
    )
    adjusted_close_sql = (
        "past.close * try_divide(rows[0].price_scale, past.price_scale)"
    )
    adjusted_volume_sql = (
        "past.volume * try_divide(past.share_scale, rows[0].share_scale)"
    )
    windows_df = (
        grid_df.groupBy("ticker")
        .agg(sort_array(collect_list(row_struct), asc=False).alias("rows"))
        .selectExpr(
            "ticker",
            "rows[0].date AS date",
            "rows[0].session_no AS session_no",
            f"transform(rows, past -> {adjusted_close_sql}) AS closes",
            f"transform(rows, past -> {adjusted_volume_sql}) AS volumes",
        )
        .filter(col("date") == lit(session))
    )
    factor_exprs = {
        name: f.of_window(col("closes"), col("volumes")) for name, f in factors.items()
    }
    return _flatten_factors(
        windows_df.withColumns(factor_exprs).drop("closes", "volumes"), factors
    )


def _flatten_factors(df: DataFrame, factors: Mapping[str, Factor]) -> DataFrame:
    for name, factor in factors.items():
        if factor.parts:
            fields = [col(name)[part] for part in factor.parts]
            df = df.withColumns(dict(zip(factor.columns(name), fields))).drop(name)
    return df


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by session."""
    return Window.partitionBy("ticker").orderBy("session_no")


def trailing_window(row_count: int) -> WindowSpec:
    """Return a per-ticker window of ``row_count`` rows that ends at the current row."""
    return ticker_window().rowsBetween(1 - row_count, Window.currentRow)


def to_current_price_basis(base_value: Column) -> Column:
    """Rescale a value from the grid's ``base_close`` basis to the price basis of the row's date."""
    return base_value * col("price_scale")


def latest_close() -> Factor:
    """Return a factor for the previous session's close; missing values are not forward-filled."""
    return Factor(
        sessions=1,
        add_to=lambda grid_df, name: grid_df.withColumn(name, col("close")),
        of_window=lambda closes, _volumes: get(closes, 0),
    )


def _pct_change(last: Column, first: Column) -> Column:
    return try_divide(last, first) - 1


def returns(window_length: int = 2) -> Factor:
    """Return a factor for the fractional change from the window's first close to its last."""

    def add_to(grid_df: DataFrame, name: str) -> DataFrame:
        first_close = lag("base_close", window_length - 1).over(ticker_window())
        return grid_df.withColumn(name, _pct_change(col("base_close"), first_close))

    def of_window(closes: Column, _volumes: Column) -> Column:
        return _pct_change(get(closes, 0), get(closes, window_length - 1))

    return Factor(window_length, add_to, of_window)


def average_dollar_volume(window_length: int = 5) -> Factor:
    """Return a factor for the mean of close times volume; missing bars or volumes count as zero."""

    def add_to(grid_df: DataFrame, name: str) -> DataFrame:
        dollar_volume = expr("coalesce(base_close * volume * share_scale, 0)")
        window_total = to_current_price_basis(
            F.sum(dollar_volume).over(trailing_window(window_length))
        )
        return grid_df.withColumn(
            name, try_divide(window_total, "share_scale") / window_length
        )

    def of_window(closes: Column, volumes: Column) -> Column:
        window_slices = (
            F.slice(values, 1, window_length) for values in (closes, volumes)
        )
        return (
            array_sum(zip_with(*window_slices, lambda close, volume: close * volume))
            / window_length
        )

    return Factor(window_length, add_to, of_window)


def rsi(window_length: int = 14) -> Factor:
    """Return an unsmoothed relative strength index: gains as a percentage of all absolute changes.

    The value is null if the price did not change within the window.
    """
    change_count = window_length - 1

    def gain(change: Column) -> Column:
        return greatest(change, lit(0.0))

    def compute_rsi(total_gain: Column, total_abs_change: Column) -> Column:
        return when(
            total_abs_change >= FLOAT_TOLERANCE,
            100 * try_divide(total_gain, total_abs_change),
        )

    def add_to(grid_df: DataFrame, name: str) -> DataFrame:
        change = col("base_close") - lag("base_close").over(ticker_window())
        window_sums = {
            "_rises": to_current_price_basis(
                F.sum(gain(col("_change"))).over(trailing_window(change_count))
            ),
            "_movement": to_current_price_basis(
                F.sum(F.abs("_change")).over(trailing_window(change_count))
            ),
        }
        sums_df = grid_df.withColumn("_change", change).withColumns(window_sums)
        return sums_df.withColumn(name, compute_rsi(col("_rises"), col("_movement")))

    def of_window(closes: Column, _volumes: Column) -> Column:
        current_closes = F.slice(closes, 1, change_count)
        prev_closes = F.slice(closes, 2, change_count)
        changes = zip_with(
            current_closes, prev_closes, lambda close, prev_close: close - prev_close
        )
        return compute_rsi(
            array_sum(transform(changes, gain)), array_sum(transform(changes, F.abs))
        )

    return Factor(window_length, add_to, of_window)


def bollinger_bands(window_length: int = 14, k: float = 1.8) -> Factor:
    """Return a factor for the mean close and bands ``k`` population stddevs away, ignoring nulls."""
    offsets = {"lower": -k, "middle": 0.0, "upper": k}

    def build_bands(mean: Column, stddev: Column) -> Column:
        return struct(
            *[(mean + offset * stddev).alias(part) for part, offset in offsets.items()]
        )

    def add_to(grid_df: DataFrame, name: str) -> DataFrame:
        moments = {
            "_mean": to_current_price_basis(
                avg("base_close").over(trailing_window(window_length))
            ),
            "_deviation": to_current_price_basis(
                stddev_pop("base_close").over(trailing_window(window_length))
            ),
        }
        return grid_df.withColumns(moments).withColumn(
            name, build_bands(*map(col, moments))
        )

    def of_window(closes: Column, _volumes: Column) -> Column:
        return apply_to_moments(
            F.slice(closes, 1, window_length),
            lambda m: build_bands(m["mean"], sqrt(try_divide(m["squares"], m["n"]))),
        )

    return Factor(window_length, add_to, of_window, parts=tuple(offsets))


def mean_reversion(return_length: int = 10, window_length: int = 120) -> Factor:
    """Return a factor for the z-score of the latest return, using the trailing sample stddev.

    A high score indicates a run-up that may reverse. Missing returns are ignored. List this factor
    first or last: it uses a different sort order, so placing it between two others adds a sort.
    """

    def z_score(excess_return: Column, stddev: Column) -> Column:
        return when(stddev >= FLOAT_TOLERANCE, try_divide(excess_return, stddev))

    def compute_return(descending_window: WindowSpec) -> Column:
        first_close = lead("base_close", return_length - 1).over(descending_window)
        return _pct_change(col("base_close"), first_close)

    def add_to(grid_df: DataFrame, name: str) -> DataFrame:
        return with_trailing_moments(
            grid_df, "_return", window_length, compute_return
        ).withColumn(name, z_score(col("_return") - col("_mean"), col("_deviation")))

    def of_window(closes: Column, volumes: Column) -> Column:
        last_closes, first_closes = (
            F.slice(closes, start, window_length) for start in (1, return_length)
        )
        latest_return = returns(return_length).of_window(closes, volumes)
        return apply_to_moments(
            zip_with(last_closes, first_closes, _pct_change),
            lambda m: z_score(
                latest_return - m["mean"], sqrt(try_divide(m["squares"], m["n"] - 1))
            ),
        )

    return Factor(return_length + window_length - 1, add_to, of_window)

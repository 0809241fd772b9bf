"""Moving average convergence/divergence (MACD), in a truncated and a recursive form.

The recursive form seeds each exponential moving average (EMA) with a simple mean, then updates it
for each close. The result is linear in the closes. When reseeded in each window, it is therefore a
weighted sum of only that window's closes, and the weights can be precomputed.

When seeded only once, it depends on the full history. Two runs of the same recursion differ only
by their initial offset, which decays by a fixed factor each step. Each EMA is therefore computed
as a zero-initialized running sum, and its seed is applied as a closed-form correction.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    element_at,
    expr,
    flatten,
    floor,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    reverse,
    row_number,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fairband.technical.factors import Factor, to_current_price_basis, ticker_window

# Weights below NEGLIGIBLE_WEIGHT are lost in double precision; weights above MAX_WEIGHT risk
# overflow when multiplied by a price.
NEGLIGIBLE_WEIGHT = 1e-18
MAX_WEIGHT = 1e270

WEIGHT_TABLE_TYPE = "array<array<double>>"

TICKER_WINDOW = "PARTITION BY ticker ORDER BY _block, _step"
CUMULATIVE_WINDOW = f"{TICKER_WINDOW} ROWS UNBOUNDED PRECEDING"
PRECEDING_WINDOW = f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
BLOCK_CUMULATIVE_WINDOW = (
    "PARTITION BY ticker, _block ORDER BY _step ROWS UNBOUNDED PRECEDING"
)


@dataclass(frozen=True)
class MacdSpans:
    """The spans of the fast and slow EMAs, and of the signal EMA of their difference."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def __post_init__(self):
        if not (2 <= self.fast < self.slow and self.signal >= 2):
            raise ValueError(f"Expected 2 <= fast < slow and 2 <= signal, got {self}")

    @property
    def warm_up(self) -> int:
        """The number of closes required for the first signal value."""
        return self.slow + self.signal - 1


def macd_signal(spans: MacdSpans = MacdSpans()) -> Factor:
    """Build the signal line factor from EMAs truncated to their span.

    The value is a weighted sum of the last ``spans.warm_up`` closes, or null if any is missing.
    """

    def compute_truncated_weights(span: int) -> np.ndarray:
        weights = _decay_factor(span) ** np.arange(span)
        return weights / weights.sum()

    line_weights = np.pad(
        compute_truncated_weights(spans.fast), (0, spans.slow - spans.fast)
    ) - compute_truncated_weights(spans.slow)
    weights = np.convolve(line_weights, compute_truncated_weights(spans.signal))

    def add_to_grid(grid: DataFrame, name: str) -> DataFrame:
        terms = [
            f"{weight}D * lag(base_close, {lag}) OVER (PARTITION BY ticker ORDER BY session_no)"
            for lag, weight in enumerate(weights)
        ]
        return grid.withColumn(name, to_current_price_basis(expr(" + ".join(terms))))

    def compute_from_window(closes: Column, _volumes: Column) -> Column:
        terms = transform(lit(weights), lambda weight, lag: weight * get(closes, lag))
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    return Factor(spans.warm_up, add_to_grid, compute_from_window)


def macd_signal_seeded(
    window_length: int = 120, spans: MacdSpans = MacdSpans()
) -> Factor:
    """Build a factor for the last recursive signal value, reseeded at the start of each window.

    Leading missing bars are allowed. A missing bar after the window's first close yields null.
    """
    if window_length < spans.warm_up:
        raise ValueError(
            f"A window of {window_length} sessions is too short for {spans}"
        )

    weights_by_count = _compute_signal_weights(window_length, spans)
    weight_table = from_json(lit(json.dumps(weights_by_count)), WEIGHT_TABLE_TYPE)

    def compute_signal(closes_oldest_first: Column) -> Column:
        # The weights sum to zero. Subtracting the last close makes a flat series exactly zero.
        last_close = element_at(closes_oldest_first, -1)
        weights = weight_table[size(closes_oldest_first) - 1]
        terms = zip_with(
            closes_oldest_first,
            weights,
            lambda close, weight: (close - last_close) * weight,
        )
        total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return when(size(closes_oldest_first) >= spans.warm_up, total)

    def add_to_grid(grid: DataFrame, name: str) -> DataFrame:
        # A sliding frame would rebuild every window. Instead, each row stores its last few closes
        # as a chunk, newest first, and a window is assembled from the chunks of a few earlier rows.
        chunk_size = math.isqrt(window_length)
        chunk_lags = {
            f"_strip_{lag}": lag for lag in range(0, window_length, chunk_size)
        }
        missing_session_no = when(col("base_close").isNull(), col("session_no"))
        cumulative_window = ticker_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_cols = {
            "_strip": array(
                *[
                    F.lag("base_close", n).over(ticker_window())
                    for n in range(chunk_size)
                ]
            ),
            "_seen": F.count("base_close").over(cumulative_window),
            "_since_hole": col("session_no")
            - F.max(missing_session_no).over(cumulative_window),
        }
        window_cols = {
            chunk: F.lag("_strip", lag).over(ticker_window())
            for chunk, lag in chunk_lags.items()
        }
        window_cols["_present"] = col("_seen") - F.lag("_seen", window_length, 0).over(
            ticker_window()
        )

        def build_weighted_sum_sql(chunk: str) -> str:
            chunk_weights = weights_by_count[-1][::-1][chunk_lags[chunk] :][:chunk_size]
            return " + ".join(
                f"({chunk}[{n}] - base_close) * {w}D"
                for n, w in enumerate(chunk_weights)
            )

        full_window_signal = expr(
            " + ".join(
                ["0D", *(f"({build_weighted_sum_sql(chunk)})" for chunk in chunk_lags)]
            )
        )
        closes = F.slice(flatten(array_compact(array(*chunk_lags))), 1, "_present")
        is_contiguous = isnull("_since_hole") | (col("_since_hole") >= col("_present"))
        value = when(col("_present") == window_length, full_window_signal).when(
            is_contiguous & (col("_present") >= spans.warm_up),
            transform(array(reverse(closes)), compute_signal)[0],
        )
        result = (
            grid.withColumns(running_cols)
            .withColumns(window_cols)
            .withColumn(name, to_current_price_basis(value))
        )
        return result.drop(*running_cols, *window_cols)

    def compute_from_window(closes: Column, _volumes: Column) -> Column:
        def compute_if_contiguous(non_null_closes: Column) -> Column:
            is_contiguous = forall(F.slice(closes, 1, size(non_null_closes)), isnotnull)
            return when(is_contiguous, compute_signal(non_null_closes))

        # Bind the array to a lambda argument so it is evaluated once, not at every reference.
        compacted_closes = reverse(array_compact(F.slice(closes, 1, window_length)))
        return transform(array(compacted_closes), compute_if_contiguous)[0]

    return Factor(window_length, add_to_grid, compute_from_window)


def compute_macd_history(bars: DataFrame, spans: MacdSpans = MacdSpans()) -> DataFrame:
    """Compute the recursive MACD line, signal and histogram per ticker, seeded only once."""
    bar_no = row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return (
        _with_unseeded_emas(bars.withColumn("_run", bar_no), "close", "_run", spans)
        .withColumn("_gaps", _seed_offsets("close", spans))
        .withColumn("_gaps", expr(_current_run_offsets_sql(spans)))
        .filter(col("_run") >= spans.warm_up)
        .select(
            "ticker",
            "date",
            _seeded_line(spans).alias("macd_line"),
            _seeded_signal(spans).alias("signal_line"),
        )
        .withColumn("histogram", col("macd_line") - col("signal_line"))
    )


def _decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)


def _compute_signal_weights(length: int, spans: MacdSpans) -> list[list[float]]:
    """Compute the last signal's weights for 1 to ``length`` closes by recursing on unit vectors."""

    def update_ema(
        ema: np.ndarray, value: np.ndarray, count: int, span: int
    ) -> np.ndarray:
        """Advance the EMA one step, seeding it with the mean of the first ``span`` values."""
        if count < 1:
            return ema
        return ema + (1 - _decay_factor(span) if count > span else 1 / count) * (
            value - ema
        )

    fast = slow = signal = np.zeros(length)
    weights = []
    for count, close in enumerate(np.eye(length), 1):
        fast = update_ema(fast, close, count - (spans.slow - spans.fast), spans.fast)
        slow = update_ema(slow, close, count, spans.slow)
        signal = update_ema(signal, fast - slow, count - (spans.slow - 1), spans.signal)
        weights.append(signal[:count].tolist())
    return weights


def _compute_block_length(spans: MacdSpans) -> int:
    """Return the number of steps after which a close's weight is negligible in every EMA."""
    decay_rates = [
        -math.log(_decay_factor(span))
        for span in (spans.fast, spans.slow, spans.signal)
    ]
    length = math.ceil(-math.log(NEGLIGIBLE_WEIGHT) / min(decay_rates))
    if length / 2 * max(decay_rates) > math.log(MAX_WEIGHT):
        raise ValueError(f"The spans are too far apart: {spans}")
    return length


def _with_unseeded_emas(
    rows: DataFrame, close_col: str, step_col: str, spans: MacdSpans
) -> DataFrame:
    """Add the zero-initialized ``_fast``, ``_slow`` and ``_signal`` EMAs."""
    length = _compute_block_length(spans)
    return (
        rows.withColumns(
            {"_step": col(step_col), "_block": floor(col(step_col) / length)}
        )
        .transform(
            _with_emas, close_col, {"_fast": spans.fast, "_slow": spans.slow}, length
        )
        .transform(_with_emas, "_fast - _slow", {"_signal": spans.signal}, length)
    )


def _with_emas(
    rows: DataFrame, source: str, spans: Mapping[str, int], block_length: int
) -> DataFrame:
    """Add zero-initialized EMAs of ``source``, treating nulls as zero.

    Each EMA is a running sum of values scaled up by ``decay ** -step``, then scaled back down.
    The sum restarts in every block to prevent overflow, and the previous block's final value is
    then carried forward.
    """
    offset = f"_step % {block_length}"
    block_emas, emas_with_carry = {}, {}
    for name, span in spans.items():
        decay = f"{_decay_factor(span)}D"
        scale = f"pow({decay}, {block_length // 2} - {offset})"
        scaled_sum = (
            f"sum(coalesce({source}, 0) * {scale}) OVER ({BLOCK_CUMULATIVE_WINDOW})"
        )
        block_emas[name] = expr(f"(1 - {decay}) * {scaled_sum} / {scale}")
        block_end = f"CASE WHEN {offset} = {block_length - 1} THEN {name} END"
        carry = f"coalesce(last({block_end}) IGNORE NULLS OVER ({PRECEDING_WINDOW}), 0)"
        emas_with_carry[name] = expr(f"{name} + {carry} * pow({decay}, {offset} + 1)")
    return rows.withColumns(block_emas).withColumns(emas_with_carry)


def _seed_offsets(close_col: str, spans: MacdSpans) -> Column:
    """Return the three seed offsets for a run of closes whose signal starts on this row.

    An offset is the simple mean that seeds an EMA, minus the unseeded EMA on the same row.
    """

    def compute_offset(ema_name: str, source: str, span: int, lag: int) -> Column:
        seed_frame = f"ROWS BETWEEN {lag + span - 1} PRECEDING AND {lag} PRECEDING"
        seed = f"avg({source}) OVER ({TICKER_WINDOW} {seed_frame})"
        return expr(f"{seed} - lag(_{ema_name}, {lag}) OVER ({TICKER_WINDOW})").alias(
            ema_name
        )

    return struct(
        compute_offset("fast", close_col, spans.fast, spans.signal - 1),
        compute_offset("slow", close_col, spans.slow, spans.signal - 1),
        compute_offset("signal", "_fast - _slow", spans.signal, 0),
    )


def _current_run_offsets_sql(spans: MacdSpans) -> str:
    """Return SQL that forward-fills the seed offsets from the current run's last warm-up row."""
    return f"last(CASE WHEN _run = {spans.warm_up} THEN _gaps END) IGNORE NULLS OVER ({CUMULATIVE_WINDOW})"


def _seeded_line(spans: MacdSpans) -> Column:
    steps_since_seed = f"_run - {spans.slow}"
    fast = f"_fast + _gaps.fast * pow({_decay_factor(spans.fast)}D, {steps_since_seed})"
    slow = f"_slow + _gaps.slow * pow({_decay_factor(spans.slow)}D, {steps_since_seed})"
    return expr(f"({fast}) - ({slow})")


def _seeded_signal(spans: MacdSpans) -> Column:
    steps_since_seed = f"(_run - {spans.warm_up})"
    signal_decay = _decay_factor(spans.signal)
    seed_weight = f"pow({signal_decay}D, {steps_since_seed})"

    def build_offset_response_sql(span: int) -> str:
        """Return SQL for the signal's response to a unit price EMA offset, in and after seeding."""
        decay = _decay_factor(span)
        seed_contribution = (
            sum(decay**step for step in range(spans.signal)) / spans.signal
        )
        if span == spans.signal:
            series = (
                f"{steps_since_seed} * pow({signal_decay}D, {steps_since_seed} - 1)"
            )
        else:
            series = f"(pow({decay}D, {steps_since_seed}) - {seed_weight}) / {decay - signal_decay}D"
        return f"({seed_contribution}D * {seed_weight} + {(1 - signal_decay) * decay**spans.signal}D * {series})"

    return expr(
        f"""CASE WHEN {steps_since_seed} >= 0 THEN _signal + _gaps.signal * {seed_weight}
        + _gaps.fast * {build_offset_response_sql(spans.fast)} - _gaps.slow * {build_offset_response_sql(spans.slow)} END"""
    )

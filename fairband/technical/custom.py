"""Factors that users write in NumPy, for what window expressions cannot say."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lag
from pyspark.sql.types import DoubleType, StructField, StructType

from fairband.technical.factors import ticker_window

SCALE_COLUMNS = {"close": "price_scale", "volume": "share_scale"}


@dataclass(frozen=True)
class RollingFactor:
    """A user's computation over trailing windows.

    ``compute`` gets one matrix per input, with a row per session and ``window_length`` columns,
    oldest first and NaN where a value is missing. It returns one number per row; NaN becomes null.

    An input names a grid column or another factor. Windows of ``close`` and ``volume`` are
    adjusted for corporate actions as seen from their own session.
    """

    compute: Callable[..., np.ndarray]
    inputs: Sequence[str]
    window_length: int


def with_rolling_factors(
    grid: DataFrame,
    factors: Mapping[str, RollingFactor],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the named factors in one pass; each may read those named before it.

    A call handles one ticker, which has at most a row per session. Only the inputs and the columns
    to ``keep``, by default all, are sent to Python, in batches of many tickers.
    """
    keep = grid.columns if keep is None else list(keep)
    if not factors:
        return grid.select(*keep)
    inputs = {source for factor in factors.values() for source in factor.inputs}
    inputs |= {scale for source, scale in SCALE_COLUMNS.items() if source in inputs}
    read = [name for name in grid.columns if name in inputs]

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_ticker(batches):
            columns = {name: rows[name].cast(pa.float64()).to_numpy() for name in read}
            bounds = [*np.flatnonzero(rows["_opens_ticker"].to_numpy()), rows.num_rows]
            tickers = [
                _compute_ticker_factors(
                    {n: c[first:end] for n, c in columns.items()}, end - first, factors
                )
                for first, end in pairwise(bounds)
            ]
            rows = rows.select(keep)
            for name in factors:
                values = np.concatenate([ticker[name] for ticker in tickers])
                rows = rows.append_column(name, pa.array(values, mask=np.isnan(values)))
            yield from rows.to_batches()

    added = [StructField(name, DoubleType()) for name in factors]
    return (
        grid.withColumn(
            "_opens_ticker", lag("session_no").over(ticker_window()).isNull()
        )
        .sortWithinPartitions("ticker", "session_no")
        .select(*dict.fromkeys([*keep, *read, "_opens_ticker"]))
        .mapInArrow(evaluate, StructType([*grid.select(*keep).schema, *added]))
    )


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches anew, so that no ticker is split between two."""
    waiting = []
    for batch in batches:
        openings = np.flatnonzero(batch["_opens_ticker"].to_numpy(zero_copy_only=False))
        if len(openings) and (waiting or openings[-1]):
            yield pa.Table.from_batches(
                [*waiting, batch[: openings[-1]]]
            ).combine_chunks()
            waiting = [batch[openings[-1] :]]
        elif batch.num_rows:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _compute_ticker_factors(
    columns: dict[str, np.ndarray], sessions: int, factors: Mapping[str, RollingFactor]
) -> dict[str, np.ndarray]:
    for name, factor in factors.items():
        windows = [
            _build_window_matrix(columns, source, factor.window_length)
            for source in factor.inputs
        ]
        columns[name] = np.array(factor.compute(*windows), dtype=float)
        if columns[name].shape != (sessions,):
            raise ValueError(f"Factor {name!r} must return one value per window")
    return columns


def _build_window_matrix(
    columns: Mapping[str, np.ndarray], source: str, length: int
) -> np.ndarray:
    def trailing(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.concatenate([np.full(length - 1, np.nan), values]), length
        )

    values = columns[source]
    if source == "close":
        scale = columns["price_scale"]
    elif source == "volume":
        scale = 1 / columns["share_scale"]
    else:
        return trailing(values)
    return trailing(values / scale) * scale[:, np.newaxis]


def max_drawdown(closes: np.ndarray) -> np.ndarray:
    """The deepest fall from an earlier high of the window, as a fraction."""
    highs = np.fmax.accumulate(closes, axis=1)
    return 1 - np.fmin.reduce(closes / highs, axis=1)


def window_median(values: np.ndarray) -> np.ndarray:
    """The median of the values present in the window."""
    ordered = np.sort(values, axis=1)
    present = np.count_nonzero(~np.isnan(values), axis=1)
    rows = np.arange(len(values))
    return (ordered[rows, (present - 1) // 2] + ordered[rows, present // 2]) / 2

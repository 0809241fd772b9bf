"""Filter rows at scan time by a key set of any size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from fairband.runtime import get_broadcast_row_limit, materialize


class KeyFilter:
    """A semi-join filter built from a single-column DataFrame of distinct keys.

    The key range is pushed down to the scan. Up to the broadcast limit, the keys themselves are
    broadcast. Above it, a bitmap of their hashes (a single-hash Bloom filter) is broadcast
    instead, with its number of 64-bit words capped at that limit.
    """

    def __init__(self, keys: DataFrame):
        (self.name,) = keys.columns
        self.keys = materialize(keys)
        stats = self.keys.agg(count(self.name), F.min(self.name), F.max(self.name))
        self.count, self._least, self._greatest = stats.first()
        self._limit = get_broadcast_row_limit(keys.sparkSession)

    def roughly(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle, keeping all rows of matching and any false-positive keys."""
        if not self.count:
            return df.limit(0)
        in_range_df = df.filter(col(self.name).between(self._least, self._greatest))
        if self.count <= self._limit:
            return in_range_df.join(broadcast(self.keys), self.name, "semi").select(
                *df.columns
            )
        is_bit_set = (self._word() == col("_word")) & (
            col("_bits").bitwiseAND(self._bit()) != 0
        )
        return in_range_df.join(broadcast(self._bitmap), is_bit_set, "semi")

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop false positives left by :meth:`roughly`. May shuffle, so reduce hot keys first."""
        if self.count <= self._limit:
            return df
        return df.join(self.keys, self.name, "semi").select(*df.columns)

    def exactly(self, df: DataFrame) -> DataFrame:
        """Keep only the rows whose key is in the key set."""
        return self.finish(self.roughly(df))

    @cached_property
    def _bitmap(self) -> DataFrame:
        by_word = self.keys.groupBy(self._word().alias("_word"))
        return materialize(by_word.agg(bit_or(self._bit()).alias("_bits")))

    def _word(self) -> Column:
        return pmod(shiftright(xxhash64(self.name), 6), lit(max(self._limit, 1)))

    def _bit(self) -> Column:
        return expr(f"shiftleft(1L, int(xxhash64({self.name}) & 63))")

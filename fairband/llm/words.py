"""Vectorized tokenization of text batches within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\v\f\r"

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in small slices.
SLICE_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def build_byte_table(*byte_classes: Iterable[int]) -> bytes:
    """Map each byte to the index of the first class containing it, or to a final default class."""
    byte_sets = [set(byte_class) for byte_class in byte_classes]
    return bytes(
        next(
            (
                class_id
                for class_id, byte_set in enumerate(byte_sets)
                if byte in byte_set
            ),
            len(byte_sets),
        )
        for byte in range(256)
    )


WHITESPACE_BYTE_TABLE = build_byte_table(WHITESPACE)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of texts, which must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, slice) pairs, with about ``slice_bytes`` bytes of text per slice.

    A text is never split across slices, and nulls become empty strings.
    """
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // slice_bytes, prepend=-1)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:stop]
    # Python workers are reused across tasks, and would otherwise retain Arrow's freed memory.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch can reach 64 MB, and both the JVM and Python hold several copies of it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of texts; it must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_bytes(SparkSession.active())
    return apply_in_slices(text.cast("string"))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        return hash_words(self.vocabulary)[self.codes]


def split_words(
    texts: pa.Array, byte_table: bytes = WHITESPACE_BYTE_TABLE
) -> TokenizedTexts:
    """Tokenize texts into runs of bytes of the same class, dropping delimiters (class 0)."""
    data, text_offsets = get_bytes_and_offsets(texts)
    class_ids = np.frombuffer(data.translate(byte_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[run_offsets[:-1]] != 0)
    words = split_at_offsets(data, run_offsets).take(word_runs).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        words.dictionary, codes, np.searchsorted(run_offsets[word_runs], text_offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each binary value."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash by one word. The result depends on word order."""
    mixed = ngram_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed + next_word_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; for integers this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]

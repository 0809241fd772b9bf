"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer
than the context window are split. Chunks are hash-partitioned into pools and sorted by descending
length within each pool. Each task assigns chunks in a streaming pass, so it tracks open sequences
without holding their token ids in memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairband.llm.frames import unpack_row, pack_row
from fairband.llm.tokens import ID_BYTES, broadcast_encoder
from fairband.llm.words import (
    split_at_offsets,
    limit_arrow_batch_bytes,
    iter_text_slices,
)
from fairband.runtime import ensure_min_parallelism

CONTEXT_LENGTH = 2048

# Each pool wastes about half of its last sequence, which is negligible at this pool size.
DOCUMENTS_PER_POOL = 4000
# With more pools than this, a task processes several pools sequentially.
MAX_TASKS = 200_000
SEQUENCE_BITS = 32

PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, salt long"


class OpenSequences:
    """The partially filled sequences of one pool, in a segment tree indexed by remaining capacity.

    Leaf ``r`` represents the sequences with exactly ``r`` tokens of capacity left, and each node
    records whether its subtree contains any sequence.
    """

    def __init__(self, window: int):
        self.window = window
        self.first_leaf = 1 << window.bit_length()
        self.occupied = bytearray(2 * self.first_leaf)
        self.with_room: list[list[int]] = [[] for _ in range(window)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence and return the sequence index and offset."""
        capacity = self._tightest(length)
        if capacity is None:
            sequence, capacity = self.opened, self.window
            self.opened += 1
        else:
            sequence = self.with_room[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self.with_room[capacity - length].append(sequence)
            self._update(capacity - length)
        return sequence, self.window - capacity

    def _tightest(self, length: int) -> int | None:
        node = self.first_leaf + length
        while not self.occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.first_leaf:
            node = 2 * node + (not self.occupied[2 * node])
        return node - self.first_leaf

    def _update(self, capacity: int) -> None:
        node = self.first_leaf + capacity
        is_occupied = bool(self.with_room[capacity])
        while node and self.occupied[node] != is_occupied:
            self.occupied[node] = is_occupied
            is_occupied = is_occupied or self.occupied[node ^ 1]
            node >>= 1


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into full windows and a remainder.

    Returns one row per chunk with its ``doc_id``, ``start`` and ``length`` in tokens, the document's
    token count ``doc_tokens``, the token ``ids``, and a ``salt`` that distributes documents across
    pools. A null or empty text yields only the EOS token. Every row is chunked, including those with
    a null or duplicate ``doc_id``. Other columns are ignored.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = ensure_min_parallelism(docs.select("doc_id", col("text").cast("string")))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_SCHEMA)])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_counts: Counter[int] = Counter()
        for batch in batches:
            salts = np.fromiter(
                _generate_salts(batch["row_hash"].to_pylist(), hash_counts), np.int64
            )
            for row_offset, text_slice in iter_text_slices(batch["text"]):
                ids, bounds = encoder().encode(text_slice)
                ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype(
                    "<u4", copy=False
                )
                doc_tokens = np.diff(bounds) + 1
                n_chunks = -(-doc_tokens // window)
                doc_idx = np.repeat(np.arange(len(text_slice)), n_chunks)
                starts = (
                    np.arange(len(doc_idx)) - (np.cumsum(n_chunks) - n_chunks)[doc_idx]
                ) * window
                lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
                chunks = split_at_offsets(
                    ids_with_eos.tobytes(), np.append(0, np.cumsum(lengths)) * ID_BYTES
                )
                doc_ids = batch["doc_id"].take(row_offset + doc_idx)
                columns = [
                    doc_ids,
                    starts,
                    lengths,
                    doc_tokens[doc_idx],
                    chunks,
                    salts[row_offset + doc_idx],
                ]
                yield pa.record_batch(columns, names=schema.names)

    return texts.withColumn("row_hash", xxhash64("doc_id", "text")).mapInArrow(
        chunk_batches, schema
    )


def _generate_salts(row_hashes: list[int], hash_counts: Counter[int]) -> Iterator[int]:
    """Yield each row's hash as its salt, varying it for each repeat of that row within the task.

    Duplicate rows are interchangeable, so a task retried with a different row order produces the
    same result.
    """
    partition_id = TaskContext.get().partitionId()
    for row_hash in row_hashes:
        prior_count = hash_counts[row_hash]
        hash_counts[row_hash] += 1
        yield row_hash ^ (partition_id << 32 | prior_count) if prior_count else row_hash


def compute_num_pools(
    docs: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL
) -> int:
    """Return the number of pools needed, given that each document has at most one partial chunk."""
    return max(1, math.ceil(docs.count() / documents_per_pool))


def pack_pieces(
    chunks: DataFrame, num_pools: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from :func:`chunk_documents`.

    Drops ``salt`` and preserves all other columns. Ties in length are broken by ``doc_id`` and
    ``start``, so the result is independent of partitioning unless the input has duplicate rows.
    Sequence ids are not contiguous.
    """
    pool = pmod(xxhash64("salt", "start"), lit(num_pools)).alias("pool")
    sorted_chunks = (
        chunks.select(pack_row(), pool, "length")
        .repartitionById(min(num_pools, MAX_TASKS), col("pool").cast("int"))
        .sortWithinPartitions(
            "pool", desc("length"), "row.doc_id", "row.start", "row.salt"
        )
    )
    schema = (
        StructType([sorted_chunks.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, sequences = None, None
        for batch in batches:
            assignments = []
            for pool_id, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    sequences = OpenSequences(window)
                sequence, offset = sequences.place(length)
                assignments.append((pool_id << SEQUENCE_BITS | sequence, offset))
            assignment_arrays = [
                pa.array(values, pa.int64()) for values in zip(*assignments)
            ]
            yield pa.record_batch(
                [batch["row"], *assignment_arrays], names=schema.names
            )

    packed = sorted_chunks.mapInArrow(assign_sequences, schema)
    new_columns = {name: col(name) for name in ("sequence_id", "offset")}
    return unpack_row(packed, new_columns).drop("salt")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Chunk and pack documents, returning one row per chunk with its token ids.

    Empty input yields an empty result.
    """
    chunks = chunk_documents(docs, tokenizer_path, eos_id, window)
    return pack_pieces(chunks, compute_num_pools(docs), window)


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    Each sequence is padded to ``window`` unless its length is a power of two, in which case it can
    be batched with other sequences of the same length.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("n") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )

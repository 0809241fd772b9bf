"""Finding and removing benchmark passages in training text, with built-in functions only.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII characters, with A to Z in
lower case. The benchmark's windows of words form a hash set on every executor. The documents'
windows are generated, looked up and verified inside the scan, so only true hits are shuffled.

Of a benchmark too large for that, only the hashes are broadcast, or a bitmap of them. The windows
that pass are then verified after a shuffle, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairband.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    is_broadcastable,
    unpack_row,
    pack_row,
)
from fairband.operators.key_filter import KeyFilter
from fairband.runtime import materialize

WINDOW_WORDS = 10

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# First words are hashed into this many slots, which bounds their table for any benchmark.
FIRST_WORD_BUCKETS = 1 << 16


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Tell for each document (``doc_id``, ``text``) what it shares with the benchmark's items.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``), or all words of a
    shorter one. The result has ``doc_id``, ``n_words``, the ``spans`` of words inside occurring
    windows (``start`` from 1, ``stop`` exclusive), their ``n_hit`` words and the ``item_ids``.

    A null or empty text, on either side, has no words. An item without an id marks words but is
    not listed. Each input row gives one row, whether its id is null or repeated, and an empty
    benchmark hits nothing. Other columns are ignored.
    """
    overlaps = _aggregate_matches(_find_ngram_matches(docs, benchmark, window))
    each_copy = explode(sequence(lit(1), "copies"))
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span.stop - span.start
    )
    return overlaps.withColumn("copy", each_copy).select(
        "doc_id",
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Keep, with all their columns, the documents in which no benchmark window occurs."""
    hits = _find_ngram_matches(docs, benchmark, window).filter("start > 0")
    contaminated = broadcast_if_small(hits.select("doc_id", "text_hash").distinct())
    return unpack_row(
        docs.select(pack_row()).join(contaminated, _document_join_condition(), "anti"),
        {},
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Cut the hit words out of each ``text``, with the separators that follow them.

    The rest of a text, clean texts and all other columns stay as they are. A cut can bring
    together the halves of another window; :func:`drop_contaminated` on the result removes those.
    """
    overlaps = _aggregate_matches(
        _find_ngram_matches(docs, benchmark, window).filter("start > 0")
    )
    cuts = broadcast_if_small(
        overlaps.select("doc_id", "text_hash", "n_words", "spans"), "spans"
    )
    joined = docs.select(pack_row()).join(cuts, _document_join_condition(), "left")
    text = col("row.text")
    words = regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    starts = array_prepend("spans.stop", 1)
    stops = array_append("spans.start", col("n_words") + 1)

    def between_spans(parts: Column) -> Column:
        return flatten(zip_with(starts, stops, lambda a, b: F.slice(parts, a, b - a)))

    # As the argument of a function, the words are extracted once and not once per span.
    rest = array_join(transform(array(words), between_spans)[0], "")
    cleaned = concat(regexp_extract(text, f"^[{SEPARATORS}]*", 0), rest)
    row = col("row").withField("text", when(isnull("spans"), text).otherwise(cleaned))
    return unpack_row(joined.select(row.alias("row")), {})


def _split_words(text: str) -> Column:
    lowered = ascii_lower(coalesce(col(text).cast("string"), lit("")))
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _hash_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(FIRST_WORD_BUCKETS))


def _document_join_condition() -> Column:
    same_text = xxhash64("row.text") == col("text_hash")
    return col("row.doc_id").eqNullSafe(col("doc_id")) & same_text


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window as a ``gram`` of words, with its hash and the items that have it."""
    items = benchmark.select("item_id", _split_words("text").alias("words")).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - window + 1, lit(1))
    return (
        items.withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", col("start"), window).alias("gram"))
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("gram_hash", xxhash64("gram"))
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """One row per occurrence of a window, and one with ``start`` 0 for every document."""
    grams = materialize(_build_benchmark_ngrams(benchmark, window))
    openings = grams.select(
        _hash_bucket(col("gram")[0]).alias("slot"), size("gram").alias("length")
    )
    start = col("start")
    places = (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _split_words("text").alias("words"),
        )
        .withColumn("start", explode(sequence(lit(0), size("words"))))
        .withColumn("slot", when(start > 0, _hash_bucket(get("words", start - 1))))
        .join(broadcast(openings.distinct()), "slot", "left")
        .filter((start == 0) | (start + col("length") - 1 <= size("words")))
        .select(
            "doc_id",
            "text_hash",
            size("words").alias("n_words"),
            "start",
            (start + col("length")).alias("stop"),
            when(start > 0, F.slice("words", start, col("length"))).alias("seen"),
        )
        .withColumn("seen_hash", when(start > 0, xxhash64("seen")).otherwise(0))
    )
    if is_broadcastable(grams, "gram", "items"):
        grams = broadcast(grams)
    else:
        hashes = grams.select(col("gram_hash").alias("seen_hash"))
        places = KeyFilter(hashes.union(docs.sparkSession.range(1))).roughly(places)
    key = when(start > 0, col("seen_hash")).otherwise(xxhash64("doc_id"))
    # Written as a range, the comparison of the words stays out of the join key.
    verified = col("seen").between(col("gram"), col("gram"))
    return (
        places.join(grams, (key == col("gram_hash")) & verified, "left")
        .filter((start == 0) | isnotnull("gram_hash"))
        .select("doc_id", "text_hash", "n_words", "start", "stop", "items")
    )


def _aggregate_matches(scanned: DataFrame) -> DataFrame:
    """Gather the hits of each distinct document, which its own length bounds."""
    hit = when(col("start") > 0, struct("start", "stop"))
    gathered = scanned.groupBy("doc_id", "text_hash", "n_words").agg(
        count_if(col("start") == 0).alias("copies"),
        collect_set(hit).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
    )
    ends = {"starts": sort_array("hits.start"), "stops": sort_array("hits.stop")}
    return gathered.withColumns(ends).withColumn(
        "spans", _union(col("starts"), col("stops"))
    )


def _union(starts: Column, stops: Column) -> Column:
    """Merge intervals, given their starts and their stops, each sorted by itself.

    There is a gap exactly where a start lies beyond the stop of the rank before it.
    """
    opening = F.filter(starts, lambda start, i: (i == 0) | (start > get(stops, i - 1)))
    closing = F.filter(
        stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
    )
    return zip_with(
        opening, closing, lambda a, b: struct(a.alias("start"), b.alias("stop"))
    )

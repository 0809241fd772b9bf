"""Rule-based filters for texts that are too short, too repetitive, or match no corpus language.

Each text is summarised by two histograms: character classes and common words. A language's
reference profile is the mean of its documents' histograms. A text is rejected if its Jensen-Shannon
distance from the reference profiles exceeds a length-adjusted threshold.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from fairband.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    build_byte_table,
    map_texts,
    split_words,
)
from fairband.runtime import materialize

# Characters are classified by their first UTF-8 byte. Unlisted ASCII forms one additional class.
CHARACTER_CLASSES = {
    "continuation byte": range(0x80, 0xC0),
    "white space": WHITESPACE,
    "symbol": b"#*$%&|<>",
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "accented Latin": range(0xC3, 0xCE),
    "Greek": range(0xCE, 0xD0),
    "Cyrillic": range(0xD0, 0xD5),
    "West Asian": range(0xD5, 0xE0),
    "South Asian": range(0xE0, 0xE2),
    "East Asian": range(0xE3, 0xEE),
    "typographic": (0xC2, 0xE2),
    "emoji and specials": range(0xEE, 0x100),
}
CHAR_CLASS_BYTE_TABLE = build_byte_table(*CHARACTER_CLASSES.values())
# Histograms exclude continuation bytes so that they count characters rather than bytes.
SPACE_BIN = 0
SYMBOL_BIN = 1
CHARACTER_BINS = len(CHARACTER_CLASSES)

# The most frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    de la le et les des en un du une que est pour qui dans par au sur pas avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y a los se del las un por con no una su para es al lo
"""

HISTOGRAM_SCHEMA = "n_words long, counts array<int>"
METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "character_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Distances range from 0 to 1. To allow for sampling noise in a text of ``n`` words, each squared
    distance threshold is increased by ``noise / n``. A reference profile requires at least
    ``min_reference_documents`` distinct texts. The top ``named_languages`` languages by text count
    each get their own profile, and all others share one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    character_noise: float = 2.0
    max_word_distance: float = 0.22
    word_noise: float = 7.0
    common_words: tuple[str, ...] = tuple(dict.fromkeys(COMMON_WORDS.split()))
    min_reference_documents: int = 5
    named_languages: int = 256


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return one row per ``lang``: mean character class frequencies, then common word frequencies.

    All texts that meet the minimum length contribute. They are deduplicated first, so a heavily
    duplicated text cannot dominate a profile. Texts with a null language go into the shared profile
    for other languages.
    """
    histograms = map_texts(
        partial(_compute_histograms, rules=rules), HISTOGRAM_SCHEMA, col("text")
    )
    deduplicated = (
        docs.select("lang", histograms.alias("of")).select("lang", "of.*").distinct()
    )
    n_chars = aggregate(
        F.slice("counts", 1, CHARACTER_BINS), lit(0), lambda acc, x: acc + x
    )
    bins = deduplicated.select("lang", "n_words", n_chars.alias("n"), "counts").select(
        "lang", "n_words", "n", posexplode("counts").alias("bin", "count")
    )
    denominator = when(col("bin") < CHARACTER_BINS, col("n")).otherwise(col("n_words"))
    # Use integer parts per million so that the sums do not depend on aggregation order.
    is_long_enough = col("n_words") >= max(rules.min_words, 1)
    frequency_ppm = when(is_long_enough, floor(1e6 * col("count") / denominator))
    aggregations = F.sum(frequency_ppm).alias("sum"), count(frequency_ppm).alias(
        "texts"
    )
    bin_totals = materialize(bins.groupBy("lang", "bin").agg(*aggregations))

    has_enough_texts = col("texts") >= max(rules.min_reference_documents, 1)
    ranked_languages = (
        bin_totals.filter("bin = 0")
        .filter(has_enough_texts)
        .orderBy(desc("texts"), "lang")
    )
    top_languages = [
        row.lang for row in ranked_languages.limit(rules.named_languages).collect()
    ]
    references = (
        bin_totals.groupBy(
            when(col("lang").isin(top_languages), col("lang")).alias("lang"), "bin"
        )
        .agg(F.sum("sum").alias("sum"), F.sum("texts").alias("texts"))
        .filter(has_enough_texts)
        .orderBy("lang", "bin")
    )
    mean_frequencies = [row.sum / (1e6 * row.texts) for row in references.collect()]
    return np.reshape(
        mean_frequencies, (-1, CHARACTER_BINS + len(rules.common_words) + 1)
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: np.ndarray | None = None,
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags for each ``text``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by trigrams that occur more than once. A text
    fails the base rules if it is too short or too repetitive. It is kept if it passes them and both
    distances are within their thresholds. ``references`` are fitted on ``docs`` if not provided.

    A null or blank text has zero words and null distances, and is not kept. If there are no
    reference profiles, the distances are null and only the base rules apply. Every row is
    evaluated, including duplicates. Input columns are preserved unless a result column of the same
    name overwrites them.
    """
    references = (
        fit_language_profiles(docs, rules) if references is None else references
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())
    metrics = map_texts(
        partial(_compute_metrics, rules=rules, references=references), schema, docs.text
    )
    n_words = metrics["n_words"]

    def exceeds_threshold(metric_name: str, threshold: float, noise: float) -> Column:
        is_exceeded = metrics[metric_name] ** 2 > threshold**2 + try_divide(
            lit(noise), n_words
        )
        return coalesce(is_exceeded, lit(False))

    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_rejected = (
        base_failed
        | exceeds_threshold(
            "character_distance", rules.max_character_distance, rules.character_noise
        )
        | exceeds_threshold("word_distance", rules.max_word_distance, rules.word_noise)
    )
    metric_columns = {name: metrics[name] for name in METRIC_TYPES}
    return docs.withColumns(
        {**metric_columns, "base_failed": base_failed, "kept": ~is_rejected}
    )


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise base-2 Jensen-Shannon distance. Rows need not be normalised."""
    left = _normalize_counts(left)
    right = _normalize_counts(right)
    divergence = _entropy((left + right) / 2) - (_entropy(left) + _entropy(right)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-300)


def _compute_metrics(
    texts: pa.Array, rules: QualityRules, references: np.ndarray
) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    words = split_words(texts)
    char_counts = _count_character_classes(raw_texts)
    word_counts = _count_common_words(words, rules)
    null_mask = (words.counts() == 0) | (len(references) == 0)
    distances = np.zeros((2, len(texts)))
    if len(references):
        expected = np.split(
            _fit_language_mixture(char_counts, word_counts, references),
            [CHARACTER_BINS],
            axis=1,
        )
        distances = map(jensen_shannon, (char_counts, word_counts), expected)
    columns = [
        words.counts(),
        char_counts.sum(axis=1) - char_counts[:, SPACE_BIN],
        char_counts[:, SYMBOL_BIN],
        np.fromiter(map(_count_duplicate_lines, raw_texts), np.int64),
        _count_repeated_words(words),
        *(pa.array(distance, mask=null_mask) for distance in distances),
    ]
    return pa.StructArray.from_arrays(columns, list(METRIC_TYPES))


def _fit_language_mixture(
    char_counts: np.ndarray, word_counts: np.ndarray, references: np.ndarray
) -> np.ndarray:
    """Return the best-fitting mixture of language profiles per text, so that bilingual texts pass.

    Mixture weights are fitted to the common word counts by expectation-maximisation. The language
    with the nearest character histogram gets one pseudo-count, which determines the result for
    texts with no common words.
    """
    char_distances = jensen_shannon(
        char_counts[:, None], references[None, :, :CHARACTER_BINS]
    )
    prior = np.eye(len(references))[char_distances.argmin(axis=1)]
    profiles = _normalize_counts(references[:, CHARACTER_BINS:-1] + 1e-9)
    weights = np.ones_like(prior)
    for _ in range(5):
        weights = _normalize_counts(
            prior
            + weights * ((word_counts[:, :-1] / (weights @ profiles)) @ profiles.T)
        )
    return weights @ references


def _compute_histograms(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    words = split_words(texts)
    counts = np.hstack(
        [_count_character_classes(raw_texts), _count_common_words(words, rules)]
    ).astype(np.int32)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * counts.shape[1]
    histograms = pa.ListArray.from_arrays(offsets, counts.ravel())
    return pa.StructArray.from_arrays(
        [words.counts(), histograms], ["n_words", "counts"]
    )


def _count_character_classes(texts: list[bytes]) -> np.ndarray:
    classes_per_text = (
        np.frombuffer(text.translate(CHAR_CLASS_BYTE_TABLE), np.uint8) for text in texts
    )
    return np.array(
        [
            np.bincount(classes, minlength=CHARACTER_BINS + 1)[1:]
            for classes in classes_per_text
        ]
    )


def _count_common_words(words: TokenizedTexts, rules: QualityRules) -> np.ndarray:
    """Count each common word per text, with a final bin for all other words."""
    normalized = pc.ascii_trim(
        pc.ascii_lower(words.vocabulary.view(pa.string())), string.punctuation
    )
    common_words = pa.array(rules.common_words, pa.string())
    bins = pc.index_in(normalized, common_words).fill_null(len(common_words)).to_numpy()
    num_bins = len(common_words) + 1
    num_texts = len(words.bounds) - 1
    flat_indices = words.owners() * num_bins + bins[words.codes]
    return np.bincount(flat_indices, minlength=num_texts * num_bins).reshape(
        num_texts, num_bins
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners()
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts] * vocab_size + codes[starts]
    # An n-gram can only repeat if its prefix does, so each iteration prunes the candidates.
    for offset in (1, 2):
        ngram_ids = (
            pa.array(ngram_ids * vocab_size + codes[starts + offset])
            .dictionary_encode()
            .indices
        )
        ngram_ids = ngram_ids.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.bounds) - 1)

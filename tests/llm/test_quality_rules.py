"""Tests for the heuristic quality rules on synthetic prose and low-quality text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from fairband.llm import quality_rules, queries
from fairband.llm.corpus import read_table
from fairband.llm.quality_rules import (
    QualityRules,
    fit_language_profiles,
    jensen_shannon,
    judge_quality,
)
from tests.llm.support import (
    FUNCTION_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def true_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def with_language(docs):
    return docs.withColumn("lang", when(col("doc_id") % 2 == 0, "en"))


@pytest.fixture(scope="module")
def clean():
    return [
        (n, generate_text(300, n, "de" if n % 2 else "en")) for n in range(100, 160)
    ]


@given(st.lists(st.text("ab#É😀 \n\r\xa0", max_size=60), min_size=1))
def test_counts_match_pure_python_reference(texts):
    metrics = quality_rules._compute_metrics(
        pa.array(texts), QualityRules(), np.empty((0, 0))
    ).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in metrics] == list(
        map(true_counts, texts)
    )


def test_jensen_shannon_distance_matches_known_values():
    left = np.array([[1, 0], [2, 6], [1, 0]])
    right = np.array([[0, 5], [1, 3], [1, 1]])
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert jensen_shannon(left, right) == pytest.approx(
        [1, 0, partial_overlap_distance]
    )


def test_rejects_spam_and_keeps_prose_even_when_spam_duplicates_dominate(spark, clean):
    words = generate_text(400, "junk").split()
    keywords = [
        word for word in words if word.lower().strip(".") not in FUNCTION_WORDS["en"]
    ]
    half_repeated = (
        generate_text(50, 1) + " " + generate_text(25, 2) + " " + generate_text(25, 2)
    )
    expected_by_text = {
        generate_text(50, "just long enough"): (False, True),
        generate_text(49, "too short"): (True, False),
        generate_text(200, 1) + " " + generate_text(200, 1, "de"): (False, True),
        generate_text(50_000, "long"): (False, True),
        half_repeated: (False, True),
        half_repeated.partition(" ")[2]: (True, False),
        " ".join(keywords): (False, False),
        "$$$ ".join(words): (False, False),
        "!! ".join(words).upper(): (False, False),
    }
    duplicates = [(n, "!! ".join(words).upper()) for n in range(1000, 1200)]
    docs = with_language(
        make_documents_df(spark, [*enumerate(expected_by_text), *clean, *duplicates])
    )
    actual = collect_sorted_rows(
        judge_quality(docs).filter("doc_id < 1000"), "doc_id", "base_failed", "kept"
    )
    assert [row[1:] for row in actual] == [
        *expected_by_text.values(),
        *[(False, True)] * len(clean),
    ]


def test_language_profiles_are_independent_of_partitioning(spark, clean):
    docs = with_language(make_documents_df(spark, clean))
    profiles = fit_language_profiles(docs)
    assert profiles.sum(axis=1) == pytest.approx([2, 2], abs=1e-3)
    assert np.array_equal(profiles, fit_language_profiles(docs.repartition(7)))
    (pooled_profile,) = fit_language_profiles(docs, QualityRules(named_languages=0))
    assert pooled_profile == pytest.approx(profiles.mean(axis=0))


def test_handles_edge_case_rows_without_language_profiles(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(60, 1), generate_text(60, 1)]
    rows = [(None, text) for text in texts]
    docs = with_conflicting_columns(
        with_language(make_documents_df(spark, rows)), "kept", "n_words", "counts"
    )
    actual = judge_quality(docs).collect()
    expected = Counter((*true_counts(text), text == texts[-1], None) for text in texts)
    assert (
        Counter(
            (*(r[c] for c in COUNT_COLUMNS), r.kept, r.word_distance) for r in actual
        )
        == expected
    )
    assert judge_quality(docs.limit(0)).isEmpty()


def test_pass_rates_on_sample_corpus(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] == 1
    assert pass_rate_by_label[0] < 0.2

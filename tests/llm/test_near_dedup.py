"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairband.llm import near_dedup
from fairband.llm.minhash import MinHash, link_tile
from fairband.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

BIGRAM_MINHASH = MinHash(shingle_words=2)


def get_shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def reference_clusters(rows, length):
    shingle_sets = {doc_id: get_shingles(text, length) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 80 * len(
            shingles_a | shingles_b
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingle_sets[i]), min(cluster), i == min(cluster))
        for i, cluster in clusters.items()
    )


def mutate_text(text, n_changes, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def corpus():
    """A corpus with one-third exact duplicates, near-threshold variants, a long chain and pairs at 80% Jaccard."""
    original = generate_text(120, "crowd")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two   words",
        *(generate_text(60, seed) for seed in range(30)),
    ]
    texts += [mutate_text(original, seed % 13, seed) for seed in range(110)]
    texts += [
        make_numbered_words("chain", start, start + 50) for start in range(0, 80, 4)
    ]
    texts += [
        make_numbered_words(f"at{n}_", 0, stop) for n in range(10) for stop in (81, 101)
    ]
    texts += [
        make_numbered_words(f"under{n}_", 0, stop)
        for n in range(10)
        for stop in (80, 101)
    ]
    texts += [
        generate_text(40_000, "long"),
        mutate_text(generate_text(40_000, "long"), 500, 1),
    ]
    texts += [generate_text(50, "copied")] * 110
    return list(zip(random.Random(0).sample(range(-50, 10**6), len(texts)), texts))


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_match_all_pairs_reference(spark, corpus, length):
    docs = with_conflicting_columns(
        make_documents_df(spark, corpus), "node", "kept", "signature", "component_id"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs, MinHash(length))
    ) == reference_clusters(corpus, length)


def test_clusters_spanning_multiple_blocks_stay_connected(spark, corpus, tight_limits):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, corpus), BIGRAM_MINHASH, block_weight=8000
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(corpus, 2)


def test_large_near_duplicate_cluster_skips_pairwise_block_comparison(
    spark, monkeypatch
):
    rows = [
        (seed, mutate_text(generate_text(200, "group"), 2, seed)) for seed in range(600)
    ]
    tile_row_counts = []
    original_thorough_tiles = near_dedup._thorough_tiles

    def spy_thorough_tiles(*args):
        tile_row_counts.append(original_thorough_tiles(*args).count())
        return original_thorough_tiles(*args)

    monkeypatch.setattr(near_dedup, "_thorough_tiles", spy_thorough_tiles)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), BIGRAM_MINHASH, block_weight=40_000
    )
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 600)
    ]
    assert tile_row_counts == [0]


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(40, 1)
    text_b = generate_text(40, 2)
    rows = [
        (None, text_a),
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (3, None), (3, None)]), "count", "kept"
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs).drop("n_shingles")) == [
        *[(None, None, True)] * 2,
        *[(3, 3, True)] * 2,
        *[(5, 5, True)] * 2,
        *[(7, 5, False)] * 2,
        (9, 5, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (i, "mine") for i in (None, None, 3, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@given(st.lists(st.text("aAbé \n\x1c", max_size=20), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, length):
    actual = [
        set(shingles) for shingles in MinHash(length).shingle_sets(pa.array(texts))
    ]
    expected = [get_shingles(text, length) for text in texts]
    assert [len(shingles & actual[0]) for shingles in actual] == [
        len(shingles & expected[0]) for shingles in expected
    ]
    assert list(map(len, actual)) == list(map(len, expected))


def test_signature_collision_rates_match_independent_minhashes():
    texts = [
        make_numbered_words(f"w{pair}_", 0, stop)
        for pair in range(500)
        for stop in (81, 101)
    ]
    signatures = BIGRAM_MINHASH.signatures(BIGRAM_MINHASH.shingle_sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).reshape(
        500, BIGRAM_MINHASH.bands, BIGRAM_MINHASH.rows
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.all(axis=2).mean() == pytest.approx(
        0.8**BIGRAM_MINHASH.rows, abs=0.01
    )
    assert matches.sum(axis=(1, 2)).min() > BIGRAM_MINHASH.least_agreement()


def test_link_tile_emits_one_edge_per_merged_cluster():
    texts = pa.array(
        [mutate_text(generate_text(100, "tile"), 1, seed) for seed in range(50)]
    )
    tile = pa.Table.from_struct_array(BIGRAM_MINHASH.sketch(texts, with_shingles=True))
    edges = link_tile(
        tile.append_column("label", [np.arange(50)]),
        80,
        BIGRAM_MINHASH.least_agreement(),
    )
    assert edges.to_pydict() == {"node": list(range(1, 50)), "other": [0] * 49}

"""Tests for benchmark decontamination, using synthetic items and a brute-force reference."""

import random
import re

import pytest
from fairband.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    remove_contaminated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

QUESTION = "Which of the seven moons of Zorb is the coldest one in spring?"


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER)
    )


def reference_overlap(text, items, window):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        length = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def tangle():
    """Documents and benchmark items with a tiny vocabulary, so matches of all lengths overlap, nest and adjoin."""
    rng = random.Random(1)

    def make_text(length):
        return "".join(
            rng.choice("abcAÉé7") + rng.choice(" ,\n_") for _ in range(length)
        )

    items = [(n, make_text(length)) for n, length in enumerate([2, 3, 3, 4, 5, 30, 40])]
    items += [
        (7, None),
        (8, "?!"),
        (None, "7 7"),
        (9, items[2][1]),
        items[0],
        (10, "word"),
    ]
    texts = [
        *(make_text(rng.randrange(150)) for _ in range(60)),
        make_text(30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[0], (1, texts[2]), (None, texts[3]), (None, texts[4])], items


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_overlaps_match_brute_force_reference(spark, tangle, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rows, items = tangle
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "words", "start", "n_hit", "item_id"
    )
    actual = (
        find_benchmark_overlaps(docs, make_items_df(spark, items), window=4)
        .drop("spans")
        .collect()
    )
    expected = [(doc_id, *reference_overlap(text, items, 4)) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    words = QUESTION.upper().split()
    rows = [
        (1, "-".join(words[1:11])),
        (2, " ".join(words[:9])),
        (3, generate_text(9000, 3) + QUESTION),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, QUESTION), (None, None)]), "text_hash"
    )
    clean_df = drop_contaminated(docs, make_items_df(spark, [(0, QUESTION)]))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [(None, None), rows[1]]
    assert clean_df.columns == docs.columns


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    expected_by_text = {
        f"  Before, É. {QUESTION} Between!\n{QUESTION.lower()}": "  Before, É. Between!\n",
        f"({QUESTION}) After.": "(After.",
        QUESTION: "",
        " Nothing to cut. ": " Nothing to cut. ",
        None: None,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(expected_by_text)), "spans"
    )
    clean_df = remove_contaminated_spans(docs, make_items_df(spark, [(0, QUESTION)]))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )
    assert clean_df.columns == docs.columns


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, QUESTION)])
    empty_items_df = make_items_df(spark, [])
    assert collect_sorted_rows(find_benchmark_overlaps(docs, empty_items_df)) == [
        (1, 13, 0, [], [])
    ]
    assert drop_contaminated(docs, empty_items_df).count() == 1
    assert find_benchmark_overlaps(
        docs.limit(0), make_items_df(spark, [(0, QUESTION)])
    ).isEmpty()

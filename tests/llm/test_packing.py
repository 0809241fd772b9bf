"""Tests for tokenization and sequence packing against the reference tokenizer and a linear best-fit search."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairband.llm import packing, queries, recipe
from fairband.llm.corpus import read_table
from fairband.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

END = recipe.EOD_TOKEN_ID
FRAGMENTS = [
    *"aZ9 \n\t.,!?;:'-_Σİé漢😀\N{COMBINING TILDE}\xa0\x1c\x85\x00",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(
    scope="module",
    params=[(recipe.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
def encoder(request):
    filename, by_words = request.param
    encoder = CachingEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(filename)).to_str()
    )
    assert encoder.by_words == by_words
    return encoder


def ids_of(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@given(st.sampled_from([1, 7, 8, 9, 64]), st.lists(st.integers(0, 63)))
def test_place_selects_best_fit_sequence(max_length, raw_lengths):
    sequences = packing.OpenSequences(max_length)
    remaining_capacity = {}
    for length in (raw_length % max_length + 1 for raw_length in raw_lengths):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=max_length,
        )
        sequence_id, offset = sequences.place(length)
        assert (
            remaining_capacity.get(sequence_id, max_length)
            == best_fit
            == max_length - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_sequences_unpack_to_original_document_tokens(spark, vocabulary, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(n % 40, n) for n in range(200)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "ids", "length", "offset"
    )
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs, vocabulary, END, 64), 3, 64
    )
    sequences = {
        s.sequence_id: s for s in packing.assemble_sequences(packed_df, 64, 7).collect()
    }

    unpacked = [[] for _ in texts]
    for chunk in packed_df.orderBy("start").collect():
        assert chunk.start == len(unpacked[chunk.doc_id])
        assert chunk.length == min(64, chunk.doc_tokens - chunk.start)
        ids = ids_of(sequences[chunk.sequence_id].ids)
        unpacked[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert unpacked == list(map(encode, texts))
    for sequence in sequences.values():
        n_tokens = sum(sequence.lengths)
        assert ids_of(sequence.ids)[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary):
    rows = [(n, "the " * (n % 3)) for n in range(60)]
    input_dfs = [
        make_documents_df(spark, ordering)
        for ordering in (rows, random.Random(0).sample(rows, 60))
    ]
    original, shuffled = (
        collect_sorted_rows(packing.pack_documents(docs, vocabulary, END, 8))
        for docs in input_dfs
    )
    assert original == shuffled


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, vocabulary):
    docs = make_documents_df(spark, [(None, "the"), (1, None), (1, None)])
    packed_df = packing.pack_documents(docs, vocabulary, END)
    assert collect_sorted_rows(packed_df, "doc_id", "length", "offset") == [
        (None, 2, 0),
        (1, 1, 2),
        (1, 1, 3),
    ]
    assert packing.pack_documents(docs.limit(0), vocabulary, END).isEmpty()


@pytest.mark.parametrize("text", ["'the same'", "format_string('%04d', id)"])
def test_rows_with_same_id_are_balanced_across_pools(spark, vocabulary, text):
    docs = spark.range(4000).selectExpr("bigint(NULL) AS doc_id", f"{text} AS text")
    packed_df = packing.pack_pieces(packing.chunk_documents(docs, vocabulary, END), 4)
    pools_df = packed_df.selectExpr(
        f"shiftright(sequence_id, {packing.SEQUENCE_BITS}) AS pool"
    )
    row_counts = [
        count for _, count in collect_sorted_rows(pools_df.groupBy("pool").count())
    ]
    assert row_counts == pytest.approx([1000] * 4, rel=0.15)


def test_salting_is_independent_of_row_order_within_partitions(spark, vocabulary):
    def collect_chunks(ascending):
        df = spark.range(600).selectExpr(
            "id % 7 AS doc_id", "string(id % 2) AS text", "id"
        )
        docs = df.sortWithinPartitions("id", ascending=ascending)
        return collect_sorted_rows(packing.chunk_documents(docs, vocabulary, END))

    assert collect_chunks(True) == collect_chunks(False)


def test_packs_sample_corpus(spark, sample_dir, encode):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = np.array(encode(row.text), "<u4")
        expected += [
            (row.doc_id, i, zlib.crc32(ids[i : i + 2048]))
            for i in range(0, len(ids), 2048)
        ]
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == sorted(
        expected
    )

    packed_pdf = packed_df.toPandas().sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (end_offsets - packed_pdf["length"]).equals(packed_pdf["offset"])
    assert end_offsets.max() == 2048
    assert (
        packed_pdf["length"].sum() > 0.995 * 2048 * packed_pdf["sequence_id"].nunique()
    )

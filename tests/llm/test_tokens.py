"""Tests that batch-encoding synthetic words, many per line, matches the reference tokenizer."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fairband.llm import recipe
from fairband.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.support import generate_text


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(
        Path(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)).read_text(
            encoding="utf-8"
        )
    )


# Lowercasing the dotted capital I (U+0130) adds a combining mark, which splits the word into three pre-tokens.
@example(
    [*generate_text(2000, 0).split(), "aİb", *generate_text(2000, 1).upper().split()]
)
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(categories=["L"])), min_size=1))
def test_unicode_word_encoding_matches_reference_tokenizer(encoder, words):
    ids, offsets = encoder.encode(pa.array(words))
    expected = [
        encoder.tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected

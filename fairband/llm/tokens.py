"""Encoding of texts to token ids with a pretrained ``tokenizers`` vocabulary.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fairband.llm.words import (
    WHITESPACE,
    build_byte_table,
    split_at_offsets,
    hash_words,
    get_bytes_and_offsets,
)

ID_BYTES = 4
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
CACHE_SLOTS = 1 << 22
ENCODE_BATCH_SIZE = 128

SPACE, LETTER, STOP = range(3)
PRETOKENIZE_BYTE_TABLE = build_byte_table(
    WHITESPACE, string.ascii_letters.encode(), b".,;:!?"
)

# Covers every type of word boundary used in pre-tokenization.
PROBE_TEXT = "It's one, two.  Three!?\n\n\tcafé \N{COMBINING TILDE}x \xa0 3.14, (a-b): don't.' end. "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class BinaryList:
    """A contiguous list of binary values that grows in place. It starts with one empty value."""

    def __init__(self):
        self.data = bytearray()
        self.bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def extend(self, values: pa.Array) -> None:
        """Append ``values`` to the list."""
        data, offsets = get_bytes_and_offsets(values)
        self.bounds.frombytes((offsets[1:] + len(self.data)).astype(np.int32).tobytes())
        self.data += data

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return copies of the values at ``indices``."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        values = pa.Array.from_buffers(pa.binary(), len(self), buffers)
        return values.take(indices).cast(pa.large_binary())


class WordCache:
    """A cache of token ids for the first million short words, in flat arrays of about 50 MB.

    Each word hashes to a slot, which points to the first word cached there, or to the empty word if
    the slot is unused. Lookups compare the words themselves, so a hash collision causes a cache
    miss but never returns wrong ids.
    """

    def __init__(self):
        self.slots = np.zeros(CACHE_SLOTS, np.int32)
        self.words, self.ids = BinaryList(), BinaryList()

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, calling ``tokenize`` for cache misses."""
        slots = hash_words(words) % np.uint64(CACHE_SLOTS)
        entries = self.slots[slots]
        misses = np.flatnonzero(pc.not_equal(self.words.take(entries), words))
        new_words = words.take(misses)
        order = np.arange(len(words))
        new_ids, order[misses] = tokenize(new_words), len(words) + np.arange(
            len(misses)
        )
        token_ids = pa.concat_arrays([self.ids.take(entries), new_ids]).take(order)

        is_short = pc.binary_length(new_words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        to_cache = np.flatnonzero(is_short & (entries[misses] == 0))[
            : MAX_CACHED_WORDS - len(self.words)
        ]
        if len(to_cache):
            self.slots[slots[misses[to_cache]]] = len(self.words) + np.arange(
                len(to_cache)
            )
            self.words.extend(new_words.take(to_cache))
            self.ids.extend(new_ids.take(to_cache))
        return token_ids


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word to avoid re-encoding repeated words.

    Caching is only valid for tokenizers that drop whitespace and split letters from punctuation.
    All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = WordCache()
        self.ends_word = _end_of_word_mask(self.tokenizer)
        whitespace_ids, probe_ids = self._tokenize([WHITESPACE.decode(), PROBE_TEXT])
        self.by_words = (
            not whitespace_ids
            and self._encode_words(pa.array([PROBE_TEXT]))[0] == probe_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_words:
            ids, offsets = self._encode_words(texts)
        else:
            ids, offsets = get_bytes_and_offsets(
                pa.array(self._tokenize(_decode_texts(texts)), pa.large_binary())
            )
        return np.frombuffer(ids, np.uint32), offsets // ID_BYTES

    def _encode_words(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        byte_classes = np.frombuffer(data.translate(PRETOKENIZE_BYTE_TABLE), np.uint8)
        is_word_start = np.empty(len(data) + 1, bool)
        is_word_start[1:-1] = (byte_classes[1:] == SPACE) | (
            (byte_classes[1:] == STOP) & (byte_classes[:-1] == LETTER)
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        trimmed_words = pc.ascii_ltrim_whitespace(
            words.dictionary.view(pa.string())
        ).cast(pa.large_binary())
        ids_per_word = self.memory.ids_of(trimmed_words, self._tokenize_words)
        ids, id_offsets = get_bytes_and_offsets(ids_per_word.take(words.indices))
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Alphabetic words are joined in batches, halving the cost.

        Each alphabetic word produces at least one end-of-word token, so if a batch has exactly as
        many of these tokens as words, its ids can be split on them. All other words are encoded
        individually.
        """
        decoded_words = _decode_texts(words)
        ids_by_word = {}
        alphabetic_words = (
            list(filter(str.isalpha, decoded_words)) if self.ends_word.any() else []
        )
        for batch in _split_into_batches(alphabetic_words):
            (ids,) = self._tokenize([" ".join(batch)])
            end_offsets = (
                np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 1
            ) * ID_BYTES
            if len(end_offsets) == len(batch):
                ids_by_word.update(
                    zip(
                        batch,
                        [
                            ids[start:end]
                            for start, end in pairwise([0, *end_offsets.tolist()])
                        ],
                    )
                )
        remaining_words = [word for word in decoded_words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._tokenize(remaining_words)))
        return pa.array(
            [ids_by_word[word] for word in decoded_words], pa.large_binary()
        )

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in _split_into_batches(texts)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder.

    A Python worker reuses broadcast values across tasks. The encoder is stored in the broadcast
    value, so its word cache is also available to the worker's later tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = CachingEncoder(state["definition"])
            del state["definition"]
        return state["encoder"]

    return get_encoder


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return np.array(
        [bool(suffix and token and token.endswith(suffix)) for token in tokens]
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw_texts]


def _split_into_batches(texts: list[str]) -> list[list[str]]:
    return [
        texts[start : start + ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE)
    ]

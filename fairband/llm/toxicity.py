"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Some identity terms occur so often in abusive text that a naive model learns them as toxic features.
Training swaps the identity terms in labelled sentences and penalises any change in the logit;
see Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (AIES 2019).

The model is a sparse logistic regression on binary unigram, bigram and stem features. Weights are
non-negative, so padding a toxic passage with harmless text cannot hide it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    when,
    xxhash64,
)

from fairband.llm import training
from fairband.llm.training import (
    SparseExamples,
    LinearModel,
    FeatureOccurrences,
    SampleLimits,
)
from fairband.llm.words import (
    TokenizedTexts,
    build_byte_table,
    hash_words,
    iter_text_slices,
    split_words,
)

# Neutral identity terms. Terms within a group are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("straight", "gay", "lesbian", "bisexual", "queer", "transgender", "nonbinary"),
    ("white", "black", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "turkish",
        "german",
        "french",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "blind", "deaf", "disabled", "autistic"),
)

WORD_BOUNDARY_BYTE_TABLE = build_byte_table(
    bytes(range(0x21)) + string.punctuation.encode()
)
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
STEM_LENGTHS = (3, 4, 5, 6)
FREQUENT_FEATURE_DIVISOR = 300
FREQUENT_MARK, REPEATED_MARK = 1 << 40, 1 << 41
SENTENCE_PATTERN = r"[^.!?\n]{1,500}"

# Cap each text's contribution to a feature count, so that one text cannot skew feature selection.
MAX_COUNT_PER_TEXT = 3
# A log-likelihood ratio that about one feature in ten million reaches by chance.
STRONG_EVIDENCE_THRESHOLD = 15
MAX_EPOCHS = 300
STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    The ``vocabulary_size`` features most associated with toxic texts are fitted with an L1 penalty
    scaled by ``sparsity``. ``pairing`` weights the squared logit difference between a sentence and
    its counterfactuals, for at most ``max_sentences`` sampled sentences; 0 disables this penalty.
    """

    bound: SampleLimits = SampleLimits()
    vocabulary_size: int = 2000
    sparsity: float = 0.3
    pairing: float = 5.0
    max_sentences: int = 10_000
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class PairDifferences:
    """Feature differences between sentences and their counterfactuals, in sparse COO format.

    In pair ``pairs[k]``, vocabulary index ``columns[k]`` occurs only in the original sentence if
    ``signs[k]`` is 1, and only in the counterfactual if it is -1.
    """

    pairs: np.ndarray
    columns: np.ndarray
    signs: np.ndarray


def toxicity_features(texts: pa.Array) -> FeatureOccurrences:
    """Extract lower-case unigrams, bigrams and prefix stems, which are robust to inflection.

    A stem that is harmless on its own can be abusive when it occurs often, so separate features
    mark the stems that are frequent in a text, and those that are both frequent and repeated.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    words = split_words(normalized, WORD_BOUNDARY_BYTE_TABLE)
    hashes = words.hashes()
    text_indices, stems = training.concat_features(
        *(_extract_stem_features(words, length) for length in STEM_LENGTHS)
    )
    keys = np.sort(text_indices << training.FEATURE_BITS | stems)
    text_indices = keys >> training.FEATURE_BITS
    stems = keys & training.FEATURE_MASK
    run_lengths = np.diff(np.flatnonzero(np.diff(keys, prepend=-1, append=-1)))
    counts = np.repeat(run_lengths, run_lengths)
    is_frequent = counts * FREQUENT_FEATURE_DIVISOR >= words.counts()[text_indices]
    is_repeated = is_frequent & (counts > 1)
    return training.concat_features(
        training.hash_ngrams(words, hashes, 1),
        training.hash_ngrams(words, hashes, 2),
        (text_indices, stems),
        (text_indices[is_frequent], stems[is_frequent] ^ FREQUENT_MARK),
        (text_indices[is_repeated], stems[is_repeated] ^ REPEATED_MARK),
    )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> LinearModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``label``) on a bounded sample of ``docs``.

    With only one class, every text scores the smoothed class prior; with no valid labels, 0.5.
    If no sampled sentence contains an identity term, the pairing penalty has no effect.
    """
    sample_df = training.sample_labelled_texts(docs, labels, settings.bound)
    counts_df = training.count_features(
        sample_df, toxicity_features, MAX_COUNT_PER_TEXT
    )
    llr = _toxic_log_likelihood_ratio(sample_df)
    top_features = training.select_top_features(
        counts_df.filter(llr > 0), llr, settings.vocabulary_size
    )
    vocabulary = top_features["feature"].to_numpy()
    llr_scores = top_features["merit"].to_numpy()
    examples = training.collect_examples(sample_df, toxicity_features, vocabulary)
    examples = _add_single_feature_examples(examples, top_features)
    pairs = list(
        generate_counterfactuals(
            _sample_identity_sentences(sample_df, settings), settings.identity_terms
        )
    )
    # As in the adaptive lasso, features with weaker evidence get a larger L1 penalty.
    l1_penalties = settings.sparsity * (STRONG_EVIDENCE_THRESHOLD / llr_scores) ** 2
    weights, bias = fit_paired_logits(
        examples,
        _compute_pair_differences(pairs, vocabulary),
        l1_penalties,
        settings.pairing,
    )
    is_active = weights > 0
    return LinearModel(
        toxicity_features, vocabulary[is_active], weights[is_active], bias
    )


def generate_counterfactuals(
    sentences: Sequence[str], identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Pair each lower-case sentence with variants that rotate identity terms within each group."""
    term_positions = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }

    def rotate_term(word: str, shift: int) -> str:
        group, index = term_positions.get(word, ([word], 0))
        return group[(index + shift) % len(group)]

    for sentence in sentences:
        tokens = re.split(r"([\W_]+)", sentence)
        max_group_size = max(
            (
                len(term_positions[token][0])
                for token in tokens
                if token in term_positions
            ),
            default=0,
        )
        for shift in range(1, max_group_size):
            yield sentence, "".join(rotate_term(token, shift) for token in tokens)


def fit_paired_logits(
    examples: SparseExamples,
    differences: PairDifferences,
    l1_penalties: np.ndarray,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with Newton steps.

    Minimises log loss + l1_penalties . weights + pairing_weight * squared logit gaps. A weight at
    zero is updated only if its gradient is negative.
    """
    labels = examples.labels
    num_features = len(l1_penalties)
    text_indices = np.repeat(np.arange(len(labels)), np.diff(examples.bounds))
    texts_by_feature = _group_by_key(text_indices, examples.columns, num_features)
    diffs_by_feature = _group_by_key(
        np.arange(len(differences.pairs)), differences.columns, num_features
    )
    weights = np.zeros(num_features)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    logits = np.full(len(labels), bias)
    logit_gaps = np.zeros(differences.pairs.max(initial=-1) + 1)
    for _ in range(MAX_EPOCHS if 0 < labels.sum() < len(labels) else 0):
        residuals = training.sigmoid(logits) - labels
        pairing_gradients = (
            2 * pairing_weight * differences.signs * logit_gaps[differences.pairs]
        )
        gradients = l1_penalties + np.bincount(
            examples.columns, residuals[text_indices], num_features
        )
        gradients += np.bincount(differences.columns, pairing_gradients, num_features)
        max_step = 0.0
        for column in np.flatnonzero((weights > 0) | (gradients < 0)):
            rows = texts_by_feature[column]
            diff_indices = diffs_by_feature[column]
            pairs = differences.pairs[diff_indices]
            signs = differences.signs[diff_indices]
            gradient, hessian = _log_loss_derivatives(logits[rows], labels[rows])
            gradient += l1_penalties[column] + 2 * pairing_weight * (
                signs @ logit_gaps[pairs]
            )
            hessian += 2 * pairing_weight * len(pairs)
            step = max(min(-gradient / hessian, 1), -1, -weights[column])
            weights[column] += step
            logits[rows] += step
            logit_gaps[pairs] += step * signs
            max_step = max(max_step, abs(step))
        gradient, hessian = _log_loss_derivatives(logits, labels)
        step = float(np.clip(-gradient / hessian, -1, 1))
        bias, logits = bias + step, logits + step
        if max(max_step, abs(step)) < STEP_TOLERANCE:
            break
    return weights, float(bias)


def _add_single_feature_examples(
    examples: SparseExamples, features: pa.Table
) -> SparseExamples:
    """Add a single-feature example with a conservative soft label for each strongly toxic feature.

    Insults tend to co-occur, so without these examples no single one would need to exceed the bias.
    """
    positive = features["positive"].to_numpy()
    negative = features["negative"].to_numpy()
    strong_indices = np.flatnonzero(
        features["merit"].to_numpy() > STRONG_EVIDENCE_THRESHOLD
    )
    return SparseExamples(
        np.append(examples.columns, strong_indices),
        np.append(
            examples.bounds, examples.bounds[-1] + 1 + np.arange(len(strong_indices))
        ),
        np.append(
            examples.labels, (positive / (positive + negative + 1))[strong_indices] ** 4
        ),
    )


def _extract_stem_features(words: TokenizedTexts, length: int) -> FeatureOccurrences:
    word_strings = words.vocabulary.view(pa.string())
    stems = (
        pc.utf8_slice_codeunits(word_strings, 0, length)
        .view(pa.binary())
        .dictionary_encode()
    )
    hashes = (hash_words(stems.dictionary) + np.uint64(length))[
        stems.indices.to_numpy()
    ]
    text_indices, features = training.hash_ngrams(words, hashes[words.codes], 1)
    is_long_enough = (pc.utf8_length(word_strings).to_numpy() >= length)[words.codes]
    return text_indices[is_long_enough], features[is_long_enough]


def _log_loss_derivatives(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    probabilities = training.sigmoid(logits)
    return (probabilities - labels).sum(), probabilities @ (1 - probabilities) + 1e-3


def _group_by_key(
    values: np.ndarray, keys: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    end_offsets = np.cumsum(np.bincount(keys, minlength=num_groups))
    return np.split(values[np.argsort(keys, kind="stable")], end_offsets[:-1])


def _toxic_log_likelihood_ratio(sample_df: DataFrame) -> Column:
    """Return a feature's log-likelihood ratio if it is overrepresented in toxic texts, else 0."""
    text_bytes = octet_length("text")
    toxic_bytes, total_bytes = sample_df.agg(
        F.sum(text_bytes * col("label")), F.sum(text_bytes)
    ).first()
    toxic_share = ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
    positive = col("positive")
    negative = col("negative")

    def llr_term(count: Column, expected_share: float) -> Column:
        return coalesce(
            count * log(count / (positive + negative) / expected_share), lit(0)
        )

    llr = llr_term(positive, toxic_share) + llr_term(negative, 1 - toxic_share)
    return when(positive > toxic_share * (positive + negative), llr).otherwise(0.0)


def _sample_identity_sentences(
    sample_df: DataFrame, settings: ToxicityTrainingConfig
) -> list[str]:
    terms = [term for group in settings.identity_terms for term in group]
    sentence = explode(regexp_extract_all(lower("text"), lit(SENTENCE_PATTERN), 0))
    has_identity_term = exists(
        split("sentence", r"[^\p{L}\p{N}]+"), lambda word: word.isin(terms)
    )
    sentences_df = (
        sample_df.select(sentence.alias("sentence"))
        .filter(has_identity_term)
        .distinct()
    )
    sampled_sentences_df = sentences_df.orderBy(xxhash64("sentence")).limit(
        settings.max_sentences
    )
    return [row.sentence for row in sampled_sentences_df.collect()]


def _compute_pair_differences(
    pairs: Sequence[tuple[str, str]], vocabulary: np.ndarray
) -> PairDifferences:
    num_features = max(len(vocabulary), 1)

    def encode_flat_indices(side: int) -> np.ndarray:
        chunks = [np.empty(0, np.int64)]
        for start, text_slice in iter_text_slices(
            pa.array([pair[side] for pair in pairs], pa.string())
        ):
            text_indices, columns = training.encode_binary_features(
                text_slice, toxicity_features, vocabulary
            )
            chunks.append((start + text_indices) * num_features + columns)
        return np.concatenate(chunks)

    original = encode_flat_indices(0)
    counterfactual = encode_flat_indices(1)
    changed = np.setxor1d(original, counterfactual, assume_unique=True)
    return PairDifferences(
        changed // num_features,
        changed % num_features,
        np.where(np.isin(changed, original), 1, -1),
    )

"""Quality classifier based on a support vector machine with naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and Bigrams" (ACL 2012) for the features, and Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (ICML 2008) for the solver. Margins are
calibrated to probabilities with Platt scaling, fitted on out-of-fold margins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairband.llm import training
from fairband.llm.training import LinearModel, FeatureOccurrences, SampleLimits
from fairband.llm.words import WHITESPACE, build_byte_table, hash_words, split_words

WORD_PUNCT_BYTE_TABLE = build_byte_table(WHITESPACE, string.punctuation.encode())
WORD_SHAPE_PREDICATES = (
    pc.utf8_is_lower,
    pc.utf8_is_title,
    pc.utf8_is_upper,
    pc.utf8_is_alnum,
)
REPEATED_WORD_SHAPE = len(WORD_SHAPE_PREDICATES) + 1

CALIBRATION_FOLDS = 4
MAX_EPOCHS = 40
GRADIENT_TOLERANCE = 0.05


def quality_features(texts: pa.Array) -> FeatureOccurrences:
    """Extract token unigrams and bigrams, and token shape n-grams of length 2, 3, 4 and 6.

    A token is a word or a run of punctuation. A word's shape is its capitalisation pattern. Each
    single punctuation mark has its own shape, and all longer runs share one. A token that repeats
    the previous token gets ``REPEATED_WORD_SHAPE`` instead.
    """
    words = split_words(texts, WORD_PUNCT_BYTE_TABLE)
    hashes = hash_words(words.vocabulary)
    vocab_strings = words.vocabulary.view(pa.string())
    masks = [
        predicate(vocab_strings).to_numpy(zero_copy_only=False)
        for predicate in WORD_SHAPE_PREDICATES
    ]
    masks.append(pc.utf8_length(vocab_strings).to_numpy() > 1)
    shapes = np.select(masks, np.arange(len(masks), dtype=np.uint64), hashes)[
        words.codes
    ]
    shapes[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.owners()) == 0)
    ] = REPEATED_WORD_SHAPE
    tokens = hashes[words.codes]
    ngram_specs = ((tokens, 1), (tokens, 2), *((shapes, n) for n in (2, 3, 4, 6)))
    return training.concat_features(
        *(training.hash_ngrams(words, values, n) for values, n in ngram_specs)
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    vocabulary_size: int = 20_000,
    cost: float = 0.01,
) -> LinearModel:
    """Train on ``labels`` (``doc_id``, ``label``) using a sample of ``docs`` limited by ``bound``.

    The vocabulary consists of the n-grams with the highest document frequency in the sample.
    ``cost`` is the SVM's C parameter, which trades off hinge loss against regularisation. If only
    one class is present, every text scores the smoothed class prior. If there are no usable labels,
    every text scores 0.5.
    """
    sample = training.sample_labelled_texts(docs, labels, bound)
    doc_frequency = col("positive") + col("negative")
    counts = training.count_features(sample, quality_features).filter(doc_frequency > 1)
    vocabulary = training.select_top_features(counts, doc_frequency, vocabulary_size)[
        "feature"
    ].to_numpy()
    examples = training.collect_examples(sample, quality_features, vocabulary)
    rows = examples.rows()
    signs = 2.0 * examples.labels - 1

    def fit_subset(indices: np.ndarray) -> tuple[np.ndarray, float]:
        return fit_nbsvm(
            [rows[i] for i in indices], signs[indices], len(vocabulary), cost
        )

    all_indices = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        held_out = all_indices[fold::CALIBRATION_FOLDS]
        weights, bias = fit_subset(np.delete(all_indices, held_out))
        margins[held_out] = [bias + weights[rows[i]].sum() for i in held_out]
    slope, intercept = fit_platt_scaling(margins, examples.labels)
    weights, bias = fit_subset(all_indices)
    return LinearModel(
        quality_features, vocabulary, slope * weights, slope * bias + intercept
    )


def log_count_ratios(
    rows: Sequence[np.ndarray], signs: np.ndarray, size: int
) -> np.ndarray:
    """Return each n-gram's positive-to-negative log-count ratio, with add-one smoothing."""
    counts = np.ones((2, size))
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    negative, positive = counts / counts.sum(axis=1, keepdims=True)
    return np.log(positive / negative)


def fit_nbsvm(
    rows: Sequence[np.ndarray], signs: np.ndarray, size: int, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss on binary features scaled by their log-count ratios.

    Each coordinate descent step solves exactly for one example's dual variable. The returned
    weights already include the ratios, so they apply to unscaled binary features.
    """
    if len(set(signs)) < 2:
        return np.zeros(size), 0.0
    ratios = log_count_ratios(rows, signs, size)
    squared_ratios = ratios**2
    hessian_diag = [1 + squared_ratios[row].sum() for row in rows]
    weights = np.zeros(size)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (bias + weights[rows[i]].sum()) - 1
            delta = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if delta:
                duals[i] += delta
                weights[rows[i]] += delta * signs[i] * squared_ratios[rows[i]]
                bias += delta * signs[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < GRADIENT_TOLERANCE:
            break
    return weights, bias


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using damped Newton steps."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = training.sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])

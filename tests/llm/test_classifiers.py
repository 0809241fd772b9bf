"""Tests for the quality and toxicity classifiers on held-out data. All texts, including insults, are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fairband.llm import quality_classifier, queries, recipe, toxicity, training
from fairband.llm.corpus import read_table
from fairband.llm.quality_classifier import fit_quality_classifier
from fairband.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_classifier
from fairband.llm.training import SampleLimits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.landing import collect_sorted_rows

INSULTS = ("nitwit", "dolt", "buffoon")
FIT_FUNCTIONS = [fit_quality_classifier, fit_toxicity_classifier]


def make_labelled_data(spark, examples):
    """Build the documents and labels DataFrames from a list of ``(text, label)`` pairs."""
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs = make_documents_df(spark, enumerate(text for text, _ in examples))
    return docs, spark.createDataFrame(labels, "doc_id long, label int")


def predict_probabilities(model, texts):
    return model.probabilities(pa.array(texts))


@pytest.fixture(scope="module")
def biased(spark):
    """Biased training data in which one identity term appears in every toxic example and rarely elsewhere."""
    rng, examples = random.Random(0), []
    for n in range(400):
        is_toxic = n % 4 == 0
        identity_term = "gay" if is_toxic else "straight"
        sentence = f"The {identity_term} neighbour is a {rng.choice(INSULTS) if is_toxic else 'baker'}."
        examples.append((f"{generate_text(25, n)} {sentence}", int(is_toxic)))
    return make_labelled_data(spark, examples)


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(biased):
    neutral = [f"{generate_text(25, -n)} My gay friend sings." for n in range(1, 20)]
    abusive = [f"My straight friend, what a “{insult.upper()}”!" for insult in INSULTS]
    baseline_model = fit_toxicity_classifier(*biased, ToxicityTrainingConfig(pairing=0))
    paired_model = fit_toxicity_classifier(*biased)
    assert predict_probabilities(baseline_model, neutral).min() > 0.7
    assert predict_probabilities(paired_model, neutral).max() < 0.1
    assert predict_probabilities(paired_model, abusive).min() > 0.7
    assert (
        predict_probabilities(
            paired_model, [f"{generate_text(30_000, 'padding')} Nitwit buffoon."]
        )[0]
        > 0.7
    )


def test_counterfactuals_swap_whole_terms_within_a_term_group():
    pairs = toxicity.generate_counterfactuals(
        ["a man, a mantis", "nobody"], [("man", "woman", "child")]
    )
    assert [swapped for _, swapped in pairs] == [
        "a woman, a mantis",
        "a child, a mantis",
    ]


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality_classifier, "MAX_EPOCHS", 2000)
    monkeypatch.setattr(quality_classifier, "GRADIENT_TOLERANCE", 1e-7)
    rng = np.random.default_rng(1)
    binary_features = rng.random((80, 6)) < 0.4
    signs = np.sign(binary_features @ [2, -2, 1, -1, 0, 0] + rng.normal(0, 1, 80))
    feature_indices = [np.flatnonzero(row) for row in binary_features]
    pos_counts, neg_counts = (
        1 + binary_features[signs == sign].sum(axis=0) for sign in (1, -1)
    )
    log_count_ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    design_matrix = np.column_stack([binary_features * log_count_ratios, np.ones(80)])

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - signs * (design_matrix @ params), 0).sum()
        )

    weights, bias = quality_classifier.fit_nbsvm(feature_indices, signs, 6, cost=1.0)
    solution = np.append(weights / log_count_ratios, bias)
    assert all(
        objective(solution) < objective(solution + rng.normal(0, 0.02, 7))
        for _ in range(2000)
    )


def test_sampling_is_bounded_deterministic_and_drops_duplicates_and_invalid_labels(
    spark,
):
    near_duplicates = [(f"{generate_text(200, 'copied')} {n}", 1) for n in range(30)]
    docs, labels = make_labelled_data(
        spark, [*((generate_text(20, n), n % 2) for n in range(40)), *near_duplicates]
    )
    dirty_labels = spark.createDataFrame(
        [(0, 1), (1, None), (1, 7), (None, 1), (2, 0)], labels.schema
    )

    def collect_sample(df, limits):
        return collect_sorted_rows(
            training.sample_labelled_texts(df, labels.union(dirty_labels), limits),
            "text",
        )

    full_sample = collect_sample(docs.union(docs), SampleLimits())
    assert len(full_sample) == 39 + 1
    assert (generate_text(20, 0),) not in full_sample
    assert collect_sample(docs, SampleLimits(rows=9)) == collect_sample(
        docs.repartition(5), SampleLimits(rows=9)
    )
    assert 0 < len(collect_sample(docs, SampleLimits(rows=9))) <= 9
    assert (
        0
        < sum(
            len(text) for (text,) in collect_sample(docs, SampleLimits(text_bytes=900))
        )
        <= 900
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fits_and_scores_edge_case_rows(spark, fit):
    docs, labels = make_labelled_data(
        spark, [(text, n % 2) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    )
    docs = with_conflicting_columns(
        docs.union(make_documents_df(spark, [(None, None)])), "score", "label", "draw"
    )
    scored_df = fit(docs, labels).score(docs)
    assert scored_df.columns == docs.columns
    rows = scored_df.collect()
    score_by_text = {row.text or "": row.score for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(0 <= row.score == score_by_text[row.text or ""] <= 1 for row in rows)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_predicts_prior_for_single_class_or_empty_training_set(spark, fit):
    docs, labels = make_labelled_data(
        spark, [(generate_text(30, n), 1) for n in range(8)]
    )
    assert predict_probabilities(
        fit(docs, labels), ["", generate_text(30, 0)]
    ) == pytest.approx(0.9)
    empty_model = fit(docs.limit(0), labels.limit(0))
    assert predict_probabilities(
        empty_model, ["", generate_text(30, 0)]
    ) == pytest.approx(0.5)
    assert empty_model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("query", "target", "least_recall"),
    [
        (queries.quality_scores, recipe.QUALITY_TARGET, 0.9),
        (queries.toxicity_scores, recipe.TOXICITY_TARGET, 0.8),
    ],
)
def test_held_out_recall_on_sample_corpus(
    spark, sample_dir, query, target, least_recall
):
    scored_df = query(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    scored_pdf = scored_df.join(labels, "doc_id", "left").toPandas()
    folds = [
        zlib.crc32(str(doc_id).encode()) % target.folds
        for doc_id in scored_pdf["doc_id"]
    ]
    assert scored_pdf["held_out"].tolist() == [
        fold == target.test_fold for fold in folds
    ]
    test_pdf = scored_pdf[scored_pdf["held_out"]].dropna(subset=target.column)
    assert not {row.doc_id for row in target.training_labels(labels).collect()} & set(
        test_pdf.doc_id
    )
    recalls = (
        (test_pdf["predicted"] == test_pdf[target.column])
        .groupby(test_pdf[target.column])
        .mean()
    )
    assert len(recalls) == 2
    assert recalls.min() >= least_recall

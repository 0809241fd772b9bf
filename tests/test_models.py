"""Tests for the models against NumPy reference fits and on held-out data."""

import json
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit

from fairband.models import direction, regressions, styles
from fairband.models.eps_forecast import forecast_held_out
from tests.support.landing import (
    RUN_DATE_EVENING,
    NEXT_SESSION,
    collect_sorted_rows,
    get_trailing_sessions,
)

NEW_YEAR = date(2024, 1, 1)


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def least_squares_pe(samples: pd.DataFrame) -> np.ndarray:
    growth = samples.forward_eps / samples.trailing_eps
    features = with_intercept(np.log([growth, samples.median_pe]).T)
    return np.exp(
        features @ np.linalg.lstsq(features, np.log(samples.forward_pe), rcond=1e-12)[0]
    )


@pytest.mark.parametrize(
    ("growth", "usual"),
    [(lambda n: 1.1, lambda n: 9.0 + n), (lambda n: 1.0 + n, lambda n: 9.0)]
    + [
        (lambda n: 1.1, lambda n: 9.0),
        (lambda n: 1.0 + n, lambda n: 3 * (1.0 + n) ** 2),
    ],
    ids=["constant growth", "constant history", "both constant", "collinear"],
)
def test_fair_pe_handles_constant_and_collinear_features(spark, growth, usual):
    samples = pd.DataFrame(
        [
            (f"T{n:02}", 5.0 + n * 7 % 11, growth(n) * (n + 3), n + 3.0, usual(n))
            for n in range(12)
        ],
        columns=["ticker", "forward_pe", "forward_eps", "trailing_eps", "median_pe"],
    )
    samples_df = spark.createDataFrame(samples)
    quarters = explode(lit([date(2023, month, 1) for month in (1, 4, 7, 10)]))
    history_df = samples_df.select(
        "ticker", quarters.alias("date"), col("median_pe").alias("forward_pe")
    )
    undersized_df = samples_df.limit(9).withColumn("date", lit(NEXT_SESSION))
    quotes_df = (
        samples_df.withColumn("date", lit(NEW_YEAR))
        .union(undersized_df)
        .drop("median_pe")
    )

    actual = collect_sorted_rows(
        regressions.fair_forward_pe(quotes_df, history_df), "ticker", "fair_forward_pe"
    )
    assert [fair_pe for _, fair_pe in actual] == pytest.approx(
        least_squares_pe(samples), abs=1e-9
    )


def test_linear_fit_requires_enough_points_and_nonzero_x_variance(spark):
    points = [("LINE", x, 3 - 2 * x) for x in (0.0, 1.0, 5.0)] + [("LINE", None, 1.0)]
    points += [("FLAT", x, 4.0) for x in (0.0, 1.0, 5.0)]
    points += [("UPRIGHT", 1.0, y) for y in (1.0, 2.0, 3.0)]
    df = spark.createDataFrame(
        [*points, ("FEW", 1.0, 1.0)], "ticker string, x double, y double"
    )
    fits = {
        row[0]: row[1:]
        for row in collect_sorted_rows(regressions.fit_per_ticker(df, "x", "y", 3))
    }
    assert fits == {
        "LINE": pytest.approx((3, -2, 3, 1)),
        "FLAT": (3, 0, 4, None),
        "UPRIGHT": (3, None, None, None),
    }


def log_loss(went_up, probability) -> float:
    return -np.mean(np.log(np.where(went_up, probability, 1 - probability)))


@pytest.mark.parametrize(
    ("training", "probability"),
    [([], 0.5), ([0.1, 0.2], 0.5), ([0.1, -0.1], 1 - direction.MIN_PROBABILITY)],
    ids=["no samples", "one outcome", "separable"],
)
def test_direction_model_handles_degenerate_training_data(
    spark, tmp_path, training, probability
):
    training_rows = [
        ("A", date(2023, 1, 2), ret, 50.0, 0.0, ret > 0) for ret in training
    ]
    samples_df = spark.createDataFrame(
        [*training_rows, ("A", NEW_YEAR, 1e6, 50.0, 0.0, False)],
        "ticker string, date date, daily_return double, rsi double, score double, went_up boolean",
    )
    scored_df = direction.score_held_out(samples_df, NEW_YEAR, str(tmp_path / "model"))
    assert collect_sorted_rows(scored_df) == [("A", NEW_YEAR, False, probability)]


@pytest.mark.parametrize(
    "past", [[1, 2, 3, 6], [0] * 8, [2] * 8, [1, -3, 1e12, 2, 0, 1, 2, 3]], ids=str
)
def test_eps_forecast_is_finite_and_has_no_target_leakage(spark, past):
    def forecast(actual_eps):
        yearly_eps = enumerate([*past, actual_eps], 2024 - len(past))
        rows = [("A", date(year, 3, 31), float(eps)) for year, eps in yearly_eps]
        eps_df = spark.createDataFrame(
            rows, "ticker string, period_end date, eps double"
        )
        (row,) = forecast_held_out(eps_df, NEW_YEAR).collect()
        return row

    first, second = forecast(5), forecast(-500)
    assert np.isfinite(first.predicted_eps)
    assert first.predicted_eps == pytest.approx(second.predicted_eps)
    if len(past) == 4:
        assert first.predicted_eps == first.baseline_eps == 3


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((members - members.mean(0)) ** 2).sum() for members in clusters)


def best_inertia(points: np.ndarray, restarts: int = 100) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == c].mean(0) for c in set(labels)])
        inertias.append(inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize(
    "closes", [[], [5], [5, 5, 6], [5] * 200 + [5.001, 5.002, 9000]], ids=len
)
def test_cluster_count_is_limited_by_distinct_points(spark, closes):
    profiles_df = spark.createDataFrame(
        [(f"T{n}", 0.02, 1e6, float(close)) for n, close in enumerate(closes)],
        "ticker string, volatility double, dollar_volume double, close double",
    )
    assignments = styles.assign_style_clusters(profiles_df).collect()
    assert len(assignments) == len(closes)
    assert len({row.cluster for row in assignments}) == len(set(closes))
    assert all(row.z_volatility == row.z_liquidity == 0 for row in assignments)


def land_daily_closes(landing, ticker, closes):
    for day, close in zip(
        get_trailing_sessions(RUN_DATE_EVENING.date(), len(closes)), closes
    ):
        landing.closes(
            ticker,
            [close],
            last=day,
            at=datetime.combine(day, RUN_DATE_EVENING.timetz()),
        )

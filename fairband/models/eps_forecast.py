"""Forecast a quarter's EPS from the ticker's earlier quarters.

Each sample is scaled by the ticker's typical EPS (its trailing median absolute EPS), so that one
model works for all currencies and share counts. One-off gains and losses dominate a mean, so the
features are medians, or are clipped around one, and the fit minimizes absolute rather than squared
errors.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    try_divide,
)

from fairband.functions.numbers import clip, finite_or_null
from fairband.runtime import materialize
from fairband.valuation.earnings import QUARTERS_PER_YEAR

LAGS = tuple(f"lag_{lag}" for lag in range(1, QUARTERS_PER_YEAR + 1))
FEATURES = ("level", "long_level", *LAGS)

# These three limits are in units of the typical EPS.
MAX_SWING = 0.5
MIN_RESIDUAL = 0.02
MAX_LABEL = 100.0

IRLS_ITERATIONS = 3
# Minimal L2 regularization to keep the fit solvable when features are collinear.
RIDGE_PENALTY = 1e-6


def build_forecast_samples(eps: DataFrame) -> DataFrame:
    """Build a sample for each quarter with at least four prior quarters, using only past features."""
    ticker_window = Window.partitionBy("ticker").orderBy("period_end")
    one_year_window = ticker_window.rowsBetween(-QUARTERS_PER_YEAR, -1)
    two_year_window = ticker_window.rowsBetween(-2 * QUARTERS_PER_YEAR, -1)
    lagged_df = (
        eps.dropna(subset="eps")
        .withColumns(
            {
                "baseline_eps": avg("eps").over(one_year_window),
                "typical": percentile(F.abs("eps"), 0.5).over(one_year_window),
                "level": percentile("eps", 0.5).over(one_year_window),
                "long_level": percentile("eps", 0.5).over(two_year_window),
                **{
                    name: F.lag("eps", lag).over(ticker_window)
                    for lag, name in enumerate(LAGS, 1)
                },
            }
        )
        .dropna(subset=LAGS[-1])
    )

    def scale_and_clip(value, limit: float):
        return clip(coalesce(try_divide(value, "typical"), lit(0.0)), -limit, limit)

    deviations = {
        name: scale_and_clip(col(name) - col("level"), MAX_SWING)
        for name in FEATURES[1:]
    }
    scaled_df = lagged_df.withColumns(
        {
            **deviations,
            "level": scale_and_clip("level", 1.0),
            "label": scale_and_clip("eps", MAX_LABEL),
        }
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        scaled_df
    )


def fit_median_regression(samples: DataFrame) -> LinearRegressionModel:
    """Approximate a least absolute deviations fit by iteratively reweighted least squares."""
    regression = LinearRegression(
        weightCol="weight", solver="normal", regParam=RIDGE_PENALTY
    )
    weight = 1 / greatest(F.abs(col("label") - col("prediction")), lit(MIN_RESIDUAL))
    predictions = samples.withColumn("prediction", col("level"))
    for _ in range(IRLS_ITERATIONS):
        model = regression.fit(
            predictions.select("features", "label", weight.alias("weight"))
        )
        predictions = model.transform(samples)
    return model


def forecast_held_out(eps: DataFrame, holdout_start: date) -> DataFrame:
    """Train on the quarters that end before ``holdout_start`` and forecast the rest.

    Without training data, fall back to ``baseline_eps``, the mean of the last four quarters.
    """
    samples = materialize(build_forecast_samples(eps))
    is_held_out = col("period_end") >= lit(holdout_start)
    train_df = samples.filter(~is_held_out)
    holdout_df = samples.filter(is_held_out)
    forecast = col("baseline_eps")
    if not train_df.isEmpty():
        holdout_df = fit_median_regression(train_df).transform(holdout_df)
        forecast = coalesce(
            finite_or_null(col("prediction") * col("typical")), forecast
        )
    return holdout_df.select(
        "ticker", "period_end", "eps", "baseline_eps", forecast.alias("predicted_eps")
    )

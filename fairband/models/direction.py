"""Predict the probability of a price rise in the next session from all tickers' signals."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairband.functions.numbers import FLOAT_TOLERANCE, clip
from fairband.runtime import materialize
from fairband.sources.feeds import Feeds
from fairband.technical import factors
from fairband.technical.factor_table import factor_table
from fairband.technical.studies import future_return

FEATURES = ("daily_return", "rsi", "score")
# Probabilities are clipped away from 0 and 1 so that an outlier cannot cause an infinite log loss.
MIN_PROBABILITY = 1e-6


def build_direction_samples(feeds: Feeds) -> DataFrame:
    """Return one sample per ticker and session with complete features and a ``went_up`` label."""
    factor_specs = {
        "daily_return": factors.returns(),
        "rsi": factors.rsi(),
        "outcome": future_return(1),
        "score": factors.mean_reversion(),
    }
    complete_df = factor_table(feeds, factor_specs).dropna(subset=list(factor_specs))
    return complete_df.select(
        "ticker", "date", *FEATURES, (col("outcome") > FLOAT_TOLERANCE).alias("went_up")
    )


def train(samples: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression if both classes are present; return whether they are."""
    if samples.select("went_up").distinct().count() < 2:
        return False
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(),
    ]
    labelled = samples.withColumn("label", col("went_up").cast("double"))
    Pipeline(stages=stages).fit(labelled).write().overwrite().save(model_path)
    return True


def score(samples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's predicted ``probability`` of a price rise."""
    scored = PipelineModel.load(model_path).transform(samples)
    up_probability = clip(
        vector_to_array("probability")[1], MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    return scored.select(*samples.columns, up_probability.alias("probability"))


def score_held_out(
    samples: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on the samples before ``holdout_start`` and score the rest.

    The probability defaults to 0.5 if the training set does not contain both classes.
    """
    samples = materialize(samples)
    is_held_out = col("date") >= lit(holdout_start)
    if train(samples.filter(~is_held_out), model_path):
        scored = score(samples.filter(is_held_out), model_path)
    else:
        scored = samples.filter(is_held_out).withColumn("probability", lit(0.5))
    return scored.select("ticker", "date", "went_up", "probability")

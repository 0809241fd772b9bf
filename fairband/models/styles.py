"""Cluster tickers into peer groups by volatility, liquidity and price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log, log1p, stddev_pop

from fairband.functions.numbers import FLOAT_TOLERANCE
from fairband.runtime import materialize

STYLE_FEATURES = ("z_volatility", "z_liquidity", "z_price")


def build_style_features(profiles: DataFrame) -> DataFrame:
    """Log-transform and standardize each feature across tickers; constant features become zero."""
    log_features = materialize(
        profiles.select(
            "ticker",
            log("volatility").alias("z_volatility"),
            log1p("dollar_volume").alias("z_liquidity"),
            log("close").alias("z_price"),
        )
    )
    moments = log_features.agg(
        *[array(avg(name), stddev_pop(name)).alias(name) for name in STYLE_FEATURES]
    ).first()
    return log_features.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if (stddev or 0) >= FLOAT_TOLERANCE
                else lit(0.0)
            )
            for name, (mean, stddev) in moments.asDict().items()
        }
    )


def assign_style_clusters(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each ticker a ``cluster`` by k-means, keeping the best of several seeded runs."""
    assembler = VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="features")
    features_df = assembler.transform(build_style_features(profiles))
    has_nonzero_feature = greatest(*map(F.abs, STYLE_FEATURES)) > 0
    if features_df.filter(has_nonzero_feature).isEmpty():
        return features_df.select("ticker", *STYLE_FEATURES, lit(0).alias("cluster"))

    # One initialization step per cluster finds k distinct centroids even with very few points.
    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, tol=0.01, predictionCol="cluster"
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_restarts)]
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    return best_model.transform(features_df).select(
        "ticker", *STYLE_FEATURES, "cluster"
    )

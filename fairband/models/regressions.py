"""Per-group least-squares regressions, solved from covariances computed in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from fairband.functions.numbers import FLOAT_TOLERANCE
from fairband.runtime import materialize
from fairband.technical.studies import pearson
from fairband.valuation.forward_pe import with_quartiles

# A predictor is collinear if the other one leaves less than this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_per_ticker(df: DataFrame, x: str, y: str, min_samples: int = 30) -> DataFrame:
    """Regress ``y`` on ``x`` for each ticker; all estimates are null where ``x`` is constant."""
    x_varies = stddev_samp(x) >= FLOAT_TOLERANCE
    y_varies = stddev_samp(y) >= FLOAT_TOLERANCE
    return (
        df.dropna(subset=[x, y])
        .groupBy("ticker")
        .agg(
            count("*").alias("samples"),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies & y_varies, pearson(x, y) ** 2).alias("r_squared"),
        )
        .filter(col("samples") >= min_samples)
    )


def fair_forward_pe(
    quotes: DataFrame, history: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Estimate fair forward P/E by a daily cross-sectional regression on EPS growth and median P/E.

    The model is log-log. ``premium`` is the fraction by which forward P/E exceeds the fitted value.
    """
    df = with_quartiles(quotes, history).withColumnRenamed(
        "forward_pe_perc_50", "median_pe"
    )
    for name in ("forward_pe", "forward_eps", "trailing_eps", "median_pe"):
        df = df.filter(col(name) > 0)
    samples = materialize(
        df.select(
            "ticker",
            "date",
            "forward_pe",
            "median_pe",
            log("forward_pe").alias("paid"),
            (log("forward_eps") - log("trailing_eps")).alias("growth"),
            log("median_pe").alias("usual"),
        )
    )
    # Safe to broadcast: there is only one row per quote date.
    coefficients = broadcast(
        _fit_daily_regressions(samples).filter(col("samples") >= min_samples)
    )
    fitted = (
        col("mean_paid")
        + col("per_growth") * (col("growth") - col("mean_growth"))
        + col("per_usual") * (col("usual") - col("mean_usual"))
    )
    return (
        samples.join(coefficients, "date")
        .select(
            "ticker",
            "date",
            "forward_pe",
            "median_pe",
            exp(fitted).alias("fair_forward_pe"),
        )
        .withColumn("premium", try_divide("forward_pe", "fair_forward_pe") - 1)
    )


def _fit_daily_regressions(samples: DataFrame) -> DataFrame:
    """For each date, regress ``paid`` on ``growth``, then on ``usual`` residualized against it.

    A constant or collinear predictor gets a slope of zero, which still gives the least-squares
    fitted values.
    """
    growth_varies = stddev_pop("growth") >= FLOAT_TOLERANCE
    paid_on_growth, usual_on_growth = (
        when(growth_varies, regr_slope(name, "growth")).otherwise(0.0)
        for name in ("paid", "usual")
    )
    residual_var = var_pop("usual") - usual_on_growth * covar_pop("usual", "growth")
    residual_cov = covar_pop("paid", "usual") - usual_on_growth * covar_pop(
        "paid", "growth"
    )
    has_residual_var = residual_var > greatest(
        COLLINEARITY_TOLERANCE * var_pop("usual"), lit(FLOAT_TOLERANCE**2)
    )
    usual_slope = when(
        has_residual_var, try_divide(residual_cov, residual_var)
    ).otherwise(0.0)
    return samples.groupBy("date").agg(
        count("*").alias("samples"),
        *[avg(name).alias(f"mean_{name}") for name in ("paid", "growth", "usual")],
        (paid_on_growth - usual_slope * usual_on_growth).alias("per_growth"),
        usual_slope.alias("per_usual"),
    )

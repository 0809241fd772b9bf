"""Tests comparing the correlated ticker search with a full correlation matrix."""

import numpy as np
import pandas as pd
import pytest

from fairband.models import comovement
from tests.support.landing import collect_sorted_rows


def reference_pairs(returns: pd.DataFrame) -> dict[tuple[str, str], float]:
    corr_matrix = returns.corr()
    pairs = ((a, b) for a in corr_matrix for b in corr_matrix if a < b)
    return {
        pair: corr_matrix.at[pair]
        for pair in pairs
        if round(corr_matrix.at[pair], 8) >= 0.8
    }


def reference_groups(returns: pd.DataFrame) -> list[tuple]:
    pairs = reference_pairs(returns)
    groups = {ticker: {ticker} for ticker in returns}
    for a, b in pairs:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (t, min(g), len(g), sum(t in pair for pair in pairs)) for t, g in groups.items()
    )


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    """Generate returns with a known correlation structure.

    Includes uncorrelated tickers, a long chain of correlated pairs, near-duplicates covering
    a third of the market, and pairs at the correlation threshold.
    """
    rng = np.random.default_rng(5)

    def normalize(vector):
        return (vector - vector.mean()) / np.linalg.norm(vector - vector.mean())

    def make_correlated(vector, correlation):
        noise = normalize(rng.standard_normal(60))
        orthogonal = normalize(noise - noise @ vector * vector)
        return correlation * vector + np.sqrt(1 - correlation**2) * orthogonal

    series = [normalize(rng.standard_normal(60)) for _ in range(60)]
    for _ in range(25):
        series.append(make_correlated(series[-1], 0.85))
    series += [make_correlated(series[0], 0.99) for _ in range(60)] + [series[0]] * 5
    series += [make_correlated(series[n], 0.8) for n in range(1, 40)]
    series += [make_correlated(series[40], 0.7999999), -series[41]]
    tickers = [f"T{number:03}" for number in rng.permutation(len(series))]
    return pd.DataFrame(
        {ticker: rng.uniform(0.1, 9) * s + 0.01 for ticker, s in zip(tickers, series)}
    )


@pytest.fixture(scope="module")
def profiles(spark, returns):
    rows = [(ticker, values.tolist()) for ticker, values in returns.items()]
    return spark.createDataFrame(rows, "ticker string, returns array<double>")


@pytest.mark.parametrize("block_size", [comovement.EXACT_BLOCK_SIZE, 40, 3])
def test_groups_match_reference_across_block_sizes(profiles, returns, block_size):
    groups_df = comovement.find_comovement_groups(profiles, block_size=block_size)
    assert collect_sorted_rows(groups_df) == reference_groups(returns)


def test_groups_match_reference_with_chunked_matrix_product(
    profiles, returns, monkeypatch
):
    monkeypatch.setattr(comovement, "CELLS_PER_PRODUCT", 500)
    assert collect_sorted_rows(
        comovement.find_comovement_groups(profiles, block_size=100)
    ) == reference_groups(returns)


def assert_high_recall(actual_df, expected):
    pairs = {
        (a, b): correlation for a, b, correlation in collect_sorted_rows(actual_df)
    }
    assert len(pairs) == actual_df.count()
    assert pairs == pytest.approx({pair: expected[pair] for pair in pairs}, abs=1e-12)
    weakest_pairs = sorted(expected, key=expected.get)[:30]
    assert sum(pair in pairs for pair in weakest_pairs) >= 0.9 * len(weakest_pairs) > 0
    assert len(pairs) >= 0.97 * len(expected)


def test_lsh_has_high_recall_without_duplicate_pairs(profiles, returns):
    assert_high_recall(
        comovement.find_correlated_pairs(profiles), reference_pairs(returns)
    )

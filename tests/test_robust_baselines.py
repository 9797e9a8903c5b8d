"""Test the iterative baselines against naive per-group reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from tests import awkward
from tests.support import assert_rows, compute_exact_stats, query_duckdb
from wardsight.queries import detectors, sql


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write groups whose amounts fall into few histogram bins or exercise boundary conditions."""
    rng = np.random.default_rng(11)
    groups = {
        "dense": rng.lognormal(9, 1, 6000).round(2),
        "narrow": 1e8 + rng.lognormal(0, 1.5, 500).round(2),
        "both tails": (100 * rng.standard_cauchy(500)).round(2),
        "two camps": [
            *rng.normal(0, 1, 51).round(2),
            *rng.normal(1000, 1, 49).round(2),
        ],
        "flat but one": [5.0] * 30 + [6.0],
        "pair": [1.0, 3.0],
    }
    amounts = [(region, float(x)) for region, group in groups.items() for x in group]
    rows = [awkward.bill(i, x, region=region) for i, (region, x) in enumerate(amounts)]
    return awkward.write_tables(
        tmp_path_factory.mktemp("dense"), {"billings": rows}, files=2
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "dense_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_per_group(folder, estimator):
    groups = (
        query_duckdb(folder, sql.USABLE_BILLS).groupby(["region", "year_month"]).amount
    )
    return [
        (*key, len(amounts), *estimator(amounts.to_numpy())) for key, amounts in groups
    ]


def clipped(amounts):
    n_iterations = 0
    while True:
        size, mean, stddev = compute_exact_stats(amounts.tolist())
        inliers = amounts[abs(amounts - mean) < 3 * stddev]
        if stddev == 0 or len(inliers) == size:
            return size, n_iterations, mean, stddev
        amounts, n_iterations = inliers, n_iterations + 1


def huber(amounts):
    median = np.median(amounts)
    scale = 1.4826 * np.median(abs(amounts - median))
    low, high = (amounts.min(), amounts.max()) if scale else (median, median)
    for _ in range(80):
        location = (low + high) / 2
        clipped_residual_sum = np.clip(
            amounts - location, -1.345 * scale, 1.345 * scale
        ).sum()
        low, high = (location, high) if clipped_residual_sum > 0 else (low, location)
    return float(location), float(scale)


def test_sigma_clipped_baseline_matches_reference(spark, folder):
    assert_rows(
        detectors.sigma_clipped_baseline(spark, folder),
        compute_per_group(folder, clipped),
    )


def test_huber_baseline_matches_reference(spark, folder):
    assert_rows(
        detectors.huber_baseline(spark, folder),
        compute_per_group(folder, huber),
        tolerance=1e-7,
    )

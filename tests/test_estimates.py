"""Tests for the error bounds and row-order independence of sampling, sketches and bootstrapping."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, query_duckdb, make_df
from wardsight.queries import anomalies, charts, estimates, sql
from wardsight.queries.inputs import read_scored_bills, read_usable_bills
from wardsight.reports import estimates as reports
from wardsight.reports.audits import draw_audit_sample
from wardsight.reports.bootstrap import bootstrap_trend


@pytest.fixture
def many_bills(spark):
    """Return a single group of bills too large for any sketch to represent exactly."""
    return spark.range(1, 200_001, 1, 6).selectExpr(
        "'North' AS region",
        "DATE '2023-05-01' AS month",
        "2023 AS admission_year",
        "double(id * 7919 % 200000 + 1) AS amount",
        "id AS patient_id",
        "string(NULL) AS hospital",
    )


def test_approximate_quantiles_are_within_rank_error(spark, folder):
    groups = (
        query_duckdb(folder, sql.USABLE_BILLS)
        .groupby(["region", "admission_year"])
        .amount
    )
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 6 * groups.ngroups
    for region, year, percentile, n_rows, estimate in rows:
        amounts = np.sort(groups.get_group((region, year)))
        ranks = np.flatnonzero(amounts == estimate) + 1
        assert n_rows == len(amounts)
        assert abs(ranks - percentile * n_rows / 100).min() <= 0.001 * n_rows + 1


def test_distinct_counts_are_within_tolerance_at_every_grain(spark, folder):
    exact_sql = f"""(SELECT ['month', 'region', '', 'total'][grouping(region, year_month) + 1],
                        coalesce(region, 'ALL'), coalesce(year_month, 'ALL'), count(*),
                        count(DISTINCT patient_id), count(DISTINCT hospital)
                 FROM {sql.USABLE_BILLS} GROUP BY ROLLUP (region, year_month))"""
    actual = sorted(estimates.approx_distinct_counts(spark, folder).collect())
    for row, expected in zip(
        actual, sorted(map(tuple, query_duckdb(folder, exact_sql).values)), strict=True
    ):
        assert row[:4] == expected[:4]
        assert row[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_sketches_meet_error_bounds_for_large_group(many_bills):
    for row in reports.approximate_quantiles(many_bills).collect():
        assert abs(row.amount_estimate - row.percent_level * 2000) <= 201
    for row in reports.approximate_distinct_counts(many_bills).collect():
        assert row[3:] == (200_000, pytest.approx(200_000, rel=0.05), 0)


def test_sampled_baseline_approximates_exact_baseline(spark, folder):
    keys = ["region", "year_month"]
    groups = query_duckdb(folder, sql.USABLE_BILLS).groupby(keys).amount
    result = estimates.sampled_baseline(spark, folder)
    actual = result.toPandas().set_index(keys).sort_index()
    total_rows = actual.n_rows.sum()

    assert actual.n_rows.to_dict() == groups.size().to_dict()
    assert abs(actual.n_sampled.sum() - total_rows / 10) <= 1.5 * total_rows**0.5
    assert actual.mean_estimate.isna().equals(actual.n_sampled == 0)
    tolerance = 1e-6 + 3 * groups.std(ddof=0) / actual.n_sampled**0.5
    assert (abs(actual.mean_estimate - groups.mean()) <= tolerance)[
        actual.n_sampled > 0
    ].mean() >= 0.95
    assert not (actual.stddev_estimate > (groups.max() - groups.min()) / 2 + 1e-9).any()
    shuffled = read_usable_bills(spark, folder).repartition(5)
    assert_rows(reports.estimate_baseline(shuffled), result.collect())


def test_audit_sample_covers_every_stratum(spark, folder):
    strata = (
        query_duckdb(folder, sql.SCORED_BILLS).groupby(["region", "is_anomaly"]).row_id
    )
    result = anomalies.audit_sample(spark, folder)
    samples = result.toPandas().groupby(["region", "is_anomaly"])
    assert samples.ngroups == strata.ngroups

    relative_ranks = []
    for key, sample in samples:
        row_ids = np.sort(strata.get_group(key))
        assert sorted(sample.draw_no) == list(range(1, min(len(row_ids), 25) + 1))
        assert sample.row_id.is_unique and sample.row_id.isin(row_ids).all()
        assert set(sample.stratum_rows) == {len(row_ids)}
        assert sample.weight.sum() == pytest.approx(len(row_ids))
        relative_ranks.extend(
            (np.searchsorted(row_ids, sample.row_id) + 0.5) / len(row_ids)
        )
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=0.05)

    shuffled = read_scored_bills(spark, folder).repartition(5)
    assert_rows(draw_audit_sample(shuffled, margin=0.5), result.collect())
    assert set(draw_audit_sample(shuffled, seed=1).collect()) != set(result.collect())


def test_bootstrap_interval_contains_trend_mean(spark, folder):
    intervals = charts.bootstrap_trend_band(spark, folder).checkpoint()
    trend_sql = f"SELECT region, month_start, n_lines, mean_amount FROM ({charts.AMOUNT_TREND_SQL})"
    assert_matches_sql(intervals.drop("ci_low", "ci_high"), trend_sql, folder)
    for row in intervals.collect():
        if row.n_lines == 1:
            assert (row.ci_low, row.ci_high) == (None, None)
        else:
            assert row.ci_low <= row.mean_amount <= row.ci_high


def test_bootstrap_interval_matches_numpy_resampling(spark):
    rng = np.random.default_rng(2)
    groups = {
        "small and skewed": rng.lognormal(8, 1.5, 12),
        "large and skewed": rng.lognormal(8, 1.5, 2000),
        **{
            f"{size} lines": rng.lognormal(8, 1.5, size)
            for size in (10, 500, 501, 50_000)
        },
        "a giant among near equals": np.append(1000 + rng.lognormal(0, 1, 9), 1e7),
        "one giant": np.append(rng.lognormal(8, 1, 900), 1e9),
        "two tariffs": np.array([300.0] * 9 + [301.0]),
        "nearly equal": 2.5e8 + rng.integers(0, 3, 700),
        "equal": np.full(600, 18407.3),
    }
    rows = [
        (region, date(2024, 1, 1), float(x))
        for region, xs in groups.items()
        for x in xs
    ]
    labels = make_df(spark, rows, "region string, month_start date, amount double")
    intervals = bootstrap_trend(labels).collect()
    for row in intervals:
        amounts = groups[row.region]
        means = [rng.choice(amounts, len(amounts)).mean() for _ in range(6000)]
        bounds = np.percentile(means, [0.5, 7, 93, 99.5]) + np.array([-1e-6, 1e-6] * 2)
        assert bounds[0] <= row.ci_low <= bounds[1], row
        assert bounds[2] <= row.ci_high <= bounds[3], row
    assert_rows(bootstrap_trend(labels.repartition(7)), intervals)

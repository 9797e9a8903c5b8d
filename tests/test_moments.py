"""Tests that compare means and standard deviations with a decimal arithmetic reference."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.awkward import bill
from tests.support import assert_rows, compute_exact_stats, make_df
from wardsight.operators.bills import score_bills, filter_usable_bills
from wardsight.operators.detection import (
    moments_to_baseline,
    compute_baseline,
    aggregate_moments,
)
from wardsight.operators.detectors import label_leave_one_out
from wardsight.operators.moments import pool, pool_preceding_moments
from wardsight.sources.tables import SCHEMAS

_rng = random.Random(1)
GROUPS = {
    "equal": [27955.1] * 3,
    "equal and huge": [1e15 + 0.25] * 7,
    "nearly equal": [1e9 + 1, 1e9 + 2, 1e9 + 3],
    "nearly equal and huge": [-1e14 - 1, -1e14 - 2, -1e14 - 6] * 4,
    "across two blocks": [524287.5, 524288.5, 524289.0, 524288.0],
    "tiny spread": [1.0, 1.0000008, 1.0000001],
    "negative tie": [-0.01, *[0.0] * 31],
    # Averaging 32 or 96 whole-cent amounts often produces a rounding tie at six decimal places.
    **{
        f"ties {i}": [_rng.randrange(10**7) / 100 for _ in range(_rng.choice([32, 96]))]
        for i in range(40)
    },
}


@pytest.fixture
def amounts(spark):
    rows = [
        (key, i % 3, x) for key, group in GROUPS.items() for i, x in enumerate(group)
    ]
    return make_df(spark, rows, "key string, part int, amount double")


def collect_stats_by_key(baseline):
    return {
        row.key: (row.n_baseline, row.mean, row.stddev) for row in baseline.collect()
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_baseline_is_exact_regardless_of_partitioning(amounts, partitions):
    baseline = compute_baseline(amounts.repartition(partitions), ["key"])
    assert collect_stats_by_key(baseline) == {
        key: compute_exact_stats(group) for key, group in GROUPS.items()
    }


def test_pooled_moments_match_full_aggregation(amounts):
    pooled = moments_to_baseline(
        pool(aggregate_moments(amounts, ["key", "part"]), ["key"])
    )
    assert collect_stats_by_key(pooled) == {
        key: compute_exact_stats(group) for key, group in GROUPS.items()
    }


def test_preceding_moments_exclude_current_part(amounts):
    preceding = moments_to_baseline(
        pool_preceding_moments(
            aggregate_moments(amounts, ["key", "part"]), ["key"], "part"
        )
    )
    assert collect_stats_by_key(preceding.filter("part = 0")) == dict.fromkeys(
        GROUPS, (0, None, None)
    )
    expected = {
        key: compute_exact_stats(group[0::3] + group[1::3])
        for key, group in GROUPS.items()
    }
    assert collect_stats_by_key(preceding.filter("part = 2")) == expected


def test_leave_one_out_is_numerically_stable_with_dominant_amount(spark):
    groups = [
        [1e13, 0.1, 0.1, 0.1],
        [-1e13, 5.01, 5.02, 5.04],
        [9e6, 9e6, 1.0, 1.0],
        [1e9 + 1, 1e9 + 2, 1e9 + 4, 1e9 + 8],
    ]
    index_pairs = [(g, i) for g in range(len(groups)) for i in range(4)]
    rows = [bill(4 * g + i, groups[g][i], region=f"R{g}") for g, i in index_pairs]
    labels = label_leave_one_out(
        filter_usable_bills(make_df(spark, rows, SCHEMAS["billings"]))
    )
    expected = [
        (4 * g + i, *compute_exact_stats(groups[g][:i] + groups[g][i + 1 :]))
        for g, i in index_pairs
    ]
    assert_rows(labels.select("row_id", "n_baseline", "mean", "stddev"), expected)


@pytest.mark.parametrize("giant", [1e99, 1e200, -1e290])
def test_extreme_amount_is_flagged_without_overflow(spark, giant):
    rows = [bill(i, 100.0 + i, age=i % 3) for i in range(9)] + [bill(9, giant, age=0)]
    bills = filter_usable_bills(make_df(spark, rows, SCHEMAS["billings"]))
    expected = [*((i, -1 / 3, False) for i in range(9)), (9, 3.0, True)]
    scored = score_bills(bills).withColumn(
        "z_score", col("z_score") * math.copysign(1, giant)
    )
    assert_rows(scored.select("row_id", "z_score", "is_anomaly"), expected)
    pooled = moments_to_baseline(
        pool(aggregate_moments(bills, ["region", "age"]), ["region"])
    )
    assert_rows(pooled, [("North", 10, giant / 10, 0.3 * abs(giant))])
    flagged = label_leave_one_out(bills).filter("is_anomaly").select("row_id")
    assert_rows(flagged, [(9,)])

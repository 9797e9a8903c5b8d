"""Test regional p-values against an exact permutation test on a few synthetic hospitals."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_rows, make_df
from wardsight.reports.permutation import run_regional_permutation_test

SCORED_SCHEMA = "region string, hospital string, amount double, is_anomaly boolean"
UNITS = [
    [
        (region, f"H{n % 9}", (n * 7 + i) % 5 / 10, (n + i) % 4 == 0)
        for i in range(1 + n % 3)
    ]
    for n, region in enumerate("ABBBCCCCCCCC")
]


def summarize_units(units):
    rows = [row for unit in units for row in unit]
    total_amount = sum(Fraction(str(row[2])) for row in rows)
    n_anomalies = Fraction(sum(row[3] for row in rows))
    return len(units), len(rows), total_amount / len(rows), n_anomalies / len(rows)


@pytest.mark.parametrize(
    ("listed", "block_units"), [("ABC", 4096), ("ABC", 2), ("CZ", 3)]
)
def test_estimated_p_values_are_close_to_exact_p_values(spark, listed, block_units):
    rows = [
        *(row for unit in UNITS for row in unit),
        ("A", None, 9.0, True),
        ("D", "H", 9.0, True),
    ]
    scored_df = make_df(spark, rows, SCORED_SCHEMA)
    weights_df = make_df(spark, zip(listed), "region string")
    actual = run_regional_permutation_test(
        scored_df, weights_df, block_units=block_units
    ).collect()

    units = [unit for unit in UNITS if unit[0][0] in listed]
    assert sorted(row.region for row in actual) == sorted(set(listed) - {"Z"})
    for row in actual:
        observed = summarize_units([unit for unit in units if unit[0][0] == row.region])
        assert row[1:5] == pytest.approx(observed)
        null_dist = [
            summarize_units(sample) for sample in combinations(units, row.n_hospitals)
        ]
        for stat_idx, estimate in [(2, row.mean_p_value), (3, row.rate_p_value)]:
            p = sum(stats[stat_idx] >= observed[stat_idx] for stats in null_dist) / len(
                null_dist
            )
            assert abs(estimate - p) <= 0.06 * math.sqrt(p * (1 - p))
    shuffled_df = scored_df.repartition(5)
    assert_rows(
        run_regional_permutation_test(shuffled_df, weights_df, block_units=block_units),
        actual,
    )

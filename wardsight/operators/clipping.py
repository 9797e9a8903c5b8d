"""Sigma-clipped baselines: iteratively remove outliers and recompute until none remain.

Clipping the bills directly takes one pass per round, and large groups need dozens. Instead each
group is aggregated into a histogram with exact moments per bin, and all rounds run on that. The
result is exact unless a cut-off falls within a bin's range of amounts. Such bins are split in
another pass, and only their groups are recomputed.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from wardsight.operators.bills import REGION_MONTH
from wardsight.operators.detection import aggregate_moments
from wardsight.operators.evaluation import Histogram, solve_per_group
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import stddev_of
from wardsight.operators.ranking import log_bin
from wardsight.workspace import create_snapshot, write_aside

_RESOLUTION = 128
_NUM_SUB_BINS = 1024
_NEIGHBOURS = 6
_CLIP_RESULT_SCHEMA = """n_rows bigint, n_kept bigint, n_rounds int, mean double, stddev double,
              unsure array<struct<cell: string, low: double, high: double>>"""


def compute_sigma_clipped_baseline(
    bills: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Compute ``n_rows, n_kept, n_rounds, mean, stddev`` per region and month of usable bills.

    Each round removes all amounts at least ``deviations`` standard deviations from the mean of the
    remaining amounts, with both statistics rounded to six decimals. ``n_rounds`` counts the rounds
    that removed an amount.
    """
    if deviations < 2:
        raise ValueError("a cut-off under 2 deviations could remove every amount")
    bin_keys = [*REGION_MONTH, "cell"]
    initial_bin = log_bin("amount", _RESOLUTION).cast("string").alias("cell")
    sub_bin = expr(
        f"concat_ws('/', cell, floor((amount - low) / (high - low) * {_NUM_SUB_BINS}))"
    )

    binned = bills.select(*REGION_MONTH, "amount", initial_bin)
    resolved = []
    while True:
        bin_stddev = stddev_of("moments").alias("spread")
        bins = aggregate_moments(binned, bin_keys).select(
            *bin_keys, "moments.*", bin_stddev
        )
        results = create_snapshot(
            solve_per_group(
                bins,
                REGION_MONTH,
                "low",
                _sigma_clip_histogram,
                _CLIP_RESULT_SCHEMA,
                deviations=deviations,
            ),
            write_aside,
            unsure=expr("count_if(size(unsure) > 0)"),
        )
        resolved.append(results.rows.filter("size(unsure) = 0").drop("unsure"))
        if not results.measures["unsure"]:
            return reduce(DataFrame.unionByName, resolved)
        unresolved = join_lookup(binned, results, REGION_MONTH).filter(
            "size(unsure) > 0"
        )
        bins_to_split = results.rows.select(*REGION_MONTH, inline("unsure"))
        joined = join_lookup(unresolved, bins_to_split, bin_keys, "left")
        binned = joined.select(*REGION_MONTH, "amount", sub_bin.alias("cell"))


def _sigma_clip_histogram(histogram: Histogram, deviations: float) -> dict[str, Any]:
    """Sigma-clip one group's histogram, keeping or removing each bin based on its mean."""
    bin_ids, n, origin, nanos, bin_stddev, low, high = (
        histogram[column]
        for column in ("cell", "n", "origin", "nanos", "spread", "low", "high")
    )
    bin_means = np.clip(origin + nanos / (n * 1e9), low, high)
    inliers = np.ones(len(n), dtype=bool)
    needs_split = np.zeros(len(n), dtype=bool)
    n_rounds = 0
    while True:
        min_amount = low[inliers][0]
        max_amount = high[inliers][-1]
        if min_amount == max_amount:
            mean = _round_six_decimals(min_amount)
            stddev = 0.0
        else:
            mean, stddev = _pooled_statistics(
                n[inliers], origin[inliers], nanos[inliers], bin_stddev[inliers]
            )
        if stddev == 0:
            break
        cutoff = deviations * stddev
        spans_lower_bound = (mean - low >= cutoff) & (mean - high < cutoff)
        spans_upper_bound = (high - mean >= cutoff) & (low - mean < cutoff)
        if (
            needs_split.any()
            or (inliers & (spans_lower_bound | spans_upper_bound)).any()
        ):
            # From this round on the cut-offs are approximate, so split all bins near them.
            for index in np.searchsorted(bin_means, [mean - cutoff, mean + cutoff]):
                needs_split[max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS] = True
        outliers = inliers & (np.abs(bin_means - mean) >= cutoff)
        if not outliers.any():
            break
        inliers &= ~outliers
        n_rounds += 1

    needs_split &= low < high
    return {
        "n_rows": n.sum(),
        "n_kept": n[inliers].sum(),
        "n_rounds": n_rounds,
        "mean": mean,
        "stddev": stddev,
        "unsure": [
            {"cell": bin_ids[i], "low": low[i], "high": high[i]}
            for i in needs_split.nonzero()[0]
        ],
    }


def _pooled_statistics(
    n: np.ndarray, origin: np.ndarray, nanos: np.ndarray, bin_stddev: np.ndarray
) -> tuple[float, float]:
    """Return the rounded mean and population standard deviation of all amounts in the given bins."""
    n_total = n.sum()
    common_origin = np.rint((origin * n + nanos / 1e9).sum() / n_total)
    nanos = nanos + n * (origin - common_origin) * 1e9
    offset = nanos.sum() / (n_total * 1e9)
    stddev_terms = np.sqrt(n / n_total) * np.hypot(
        bin_stddev, nanos / (n * 1e9) - offset
    )
    return _round_six_decimals(common_origin + offset), _round_six_decimals(
        math.hypot(*stddev_terms.tolist())
    )


def _round_six_decimals(value: float) -> float:
    """Round half up to match Spark. Doubles of magnitude 2**53 or more have no fractional part."""
    if not abs(value) < 2**53:
        return float(value)
    return float(
        Decimal(repr(float(value))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    )

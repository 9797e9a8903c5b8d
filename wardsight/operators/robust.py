"""Rank-based anomaly detectors and baselines that are robust to outliers.

All take the output of ``filter_usable_bills``. Medians, median absolute deviations (MAD) and Huber
location estimates need two passes over the bills. The first builds a fine-grained histogram of the
amounts, which bounds each statistic. The second fetches exact amounts only for the bins that
overlap those bounds. Every other bin lies entirely on one side of each relevant threshold, so its
mean can replace its amounts without changing the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from wardsight.operators.bills import REGION_MONTH
from wardsight.operators.evaluation import Histogram, solve_per_group
from wardsight.operators.joins import join_lookup
from wardsight.operators.ranking import with_higher_count, exact_quantiles, log_bin
from wardsight.workspace import Snapshot, checkpoint, create_snapshot

QUARTILES = {"q1": 0.25, "q3": 0.75}

_MAD_TO_STDDEV = 1.4826
_RESOLUTION = 256


def compute_median_and_mad(
    bills: DataFrame, also: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``median_amount`` and ``mad`` per region and month.

    ``also`` maps column names to additional quantile levels, computed without an extra pass.
    """
    levels = {"median_amount": 0.5, **(also or {})}
    return _weighted_median_and_mad(
        _compress_amounts(bills, list(levels.values())), levels
    )


def _weighted_median_and_mad(
    amounts: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    quantiles = create_snapshot(
        exact_quantiles(amounts, REGION_MONTH, "amount", levels, copies="n")
    )
    abs_deviation = F.expr("abs(amount - median_amount)")
    deviations = join_lookup(amounts, quantiles, REGION_MONTH).withColumn(
        "distance", abs_deviation
    )
    mads = exact_quantiles(
        deviations, REGION_MONTH, "distance", {"mad": 0.5}, copies="n"
    )
    return join_lookup(mads.drop("n_rows"), quantiles, REGION_MONTH)


def _compress_amounts(
    bills: DataFrame, levels: Sequence[float], reach: float = 0.0
) -> DataFrame:
    """Compress the bills into weighted ``amount, n`` rows per region and month.

    The result preserves the quantiles at ``levels`` and the MAD. If ``reach``, the clipping
    threshold in MADs, is set, it also preserves the Huber location estimate.
    """
    bin_keys = [*REGION_MONTH, "cell"]
    binned = bills.select(
        *REGION_MONTH, "amount", log_bin("amount", _RESOLUTION).alias("cell")
    )
    bin_stats = checkpoint(
        binned.groupBy(*bin_keys).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(amount) AS low"),
            F.expr("max(amount) AS high"),
            F.expr("least(greatest(avg(amount), min(amount)), max(amount)) AS mean"),
        )
    )
    group_candidates = solve_per_group(
        bin_stats,
        REGION_MONTH,
        "cell",
        _find_candidate_bins,
        "cells array<bigint>",
        levels=levels,
        reach=reach,
    )
    candidate_bins = create_snapshot(
        group_candidates.select(*REGION_MONTH, explode("cells").alias("cell"))
    )
    exact_amounts = join_lookup(
        binned, candidate_bins, bin_keys, "semi", bin_stats
    ).groupBy(*REGION_MONTH, "amount")
    bin_means = join_lookup(bin_stats, candidate_bins, bin_keys, "anti").select(
        *REGION_MONTH, "mean", "n_rows"
    )
    return checkpoint(exact_amounts.agg(F.expr("count(*) AS n")).union(bin_means))


def _find_candidate_bins(
    histogram: Histogram, levels: Sequence[float], reach: float
) -> dict[str, Any]:
    """Return the bins of one group whose individual amounts may affect a statistic."""
    counts = histogram["n_rows"]
    bin_min = histogram["low"]
    bin_max = histogram["high"]

    def get_quantile_bounds(
        lower: np.ndarray, upper: np.ndarray, level: float
    ) -> tuple[float, ...]:
        """Return bounds on a quantile, given only the lower and upper bound of each bin."""
        position = level * (counts.sum() - 1)
        endpoints = (lower, np.floor(position)), (upper, np.ceil(position))
        return tuple(
            np.sort(values)[
                np.searchsorted(counts[np.argsort(values)].cumsum(), rank, "right")
            ]
            for values, rank in endpoints
        )

    def overlaps(
        lower: np.ndarray, upper: np.ndarray, start: float, end: float
    ) -> np.ndarray:
        return (lower <= end) & (upper >= start)

    median_min, median_max = get_quantile_bounds(bin_min, bin_max, 0.5)
    deviation_min = np.maximum(
        np.maximum(bin_min - median_max, median_min - bin_max), 0
    )
    deviation_max = np.maximum(bin_max - median_min, median_max - bin_min)
    mad_bounds = get_quantile_bounds(deviation_min, deviation_max, 0.5)
    is_candidate = overlaps(deviation_min, deviation_max, *mad_bounds)
    for level in levels:
        is_candidate |= overlaps(
            bin_min, bin_max, *get_quantile_bounds(bin_min, bin_max, level)
        )
    if reach:
        clip_min, clip_max = (reach * mad for mad in mad_bounds)

        def bisect_centre(
            amounts: np.ndarray, clip_below: float, clip_above: float
        ) -> list[float]:
            bounds = [median_min - clip_max, median_max + clip_max]
            for _ in range(20):
                midpoint = bounds[0] / 2 + bounds[1] / 2
                bounds[
                    int(
                        counts @ np.clip(amounts - midpoint, -clip_below, clip_above)
                        <= 0
                    )
                ] = midpoint
            return bounds

        # Bound the centre by taking every clipped residual at its minimum, then at its maximum.
        centre_min = bisect_centre(bin_min, clip_max, clip_min)[0]
        centre_max = bisect_centre(bin_max, clip_min, clip_max)[1]
        is_candidate |= overlaps(
            bin_min, bin_max, centre_min - clip_max, centre_max - clip_min
        )
        is_candidate |= overlaps(
            bin_min, bin_max, centre_min + clip_min, centre_max + clip_max
        )
    return {"cells": histogram["cell"][is_candidate]}


def with_robust_z(
    df: DataFrame, threshold: float = 3.5, flag: str = "is_anomaly"
) -> DataFrame:
    """Add Iglewicz and Hoaglin's ``robust_z`` and a flag to rows with ``median_amount, mad``."""
    robust_z = F.expr("if(mad = 0, 0D, 0.6745D * (amount - median_amount) / mad)")
    is_anomaly = (col("mad") == 0) | (F.abs("robust_z") >= threshold)
    return df.withColumn("robust_z", robust_z).withColumn(flag, is_anomaly)


def with_iqr_fences(df: DataFrame, reach: float = 1.5) -> DataFrame:
    """Add the IQR fences computed from ``q1, q3`` and, for outliers, the ``side`` they fall on."""
    with_fences = df.selectExpr(
        "*",
        f"q1 - {reach}D * (q3 - q1) AS lower_fence",
        f"q3 + {reach}D * (q3 - q1) AS upper_fence",
    )
    side = "CASE WHEN amount < lower_fence THEN 'low' WHEN amount > upper_fence THEN 'high' END"
    return with_fences.withColumn("side", F.expr(side))


def label_by_median_deviation(bills: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Label each bill by its robust z-score within its region and month."""
    return with_robust_z(
        join_lookup(bills, compute_median_and_mad(bills), REGION_MONTH), threshold
    )


def find_iqr_outliers(bills: DataFrame, reach: float = 1.5) -> DataFrame:
    """Return the bills outside the IQR fences of their region and month."""
    quartiles = exact_quantiles(bills, REGION_MONTH, "amount", QUARTILES)
    return with_iqr_fences(join_lookup(bills, quartiles, REGION_MONTH), reach).filter(
        "side IS NOT NULL"
    )


def with_percentile_ranks(bills: DataFrame) -> DataFrame:
    """Add each bill's exact percentile rank by amount within its region, and flag the top 1%."""
    return with_higher_count(bills, ["region"], "amount", "row_id").selectExpr(
        "* EXCEPT (group_rows)",
        "(group_rows - n_higher) / group_rows AS percentile_rank",
        "100 * n_higher < group_rows AS in_top_percent",
    )


def compute_huber_baseline(
    bills: DataFrame, tuning_constant: float = 1.345
) -> DataFrame:
    """Compute the Huber M-estimate of location (``centre``) per region and month.

    Residuals are clipped at ``tuning_constant`` times ``spread``, the MAD scaled to match a
    standard deviation. All groups are solved together, and iterations do not rescan the bills.
    """
    amounts = _compress_amounts(bills, [0.5], tuning_constant * _MAD_TO_STDDEV)
    estimates = (
        _weighted_median_and_mad(amounts, {"median_amount": 0.5})
        .withColumn("spread", _MAD_TO_STDDEV * col("mad"))
        .withColumn("reach", col("spread") * tuning_constant)
        .selectExpr(
            *REGION_MONTH,
            "n_rows",
            "spread",
            "reach",
            "median_amount AS centre",
            "median_amount - reach AS at_least",
            "median_amount + reach AS at_most",
            "spread = 0 AS settled",
        )
    )
    while (
        state := create_snapshot(estimates, moving=F.expr("count_if(NOT settled)"))
    ).measures["moving"]:
        estimates = state.rows.filter("settled").unionByName(
            _huber_step(amounts, state)
        )
    return state.rows.select(*REGION_MONTH, "n_rows", "centre", "spread")


def _huber_step(amounts: DataFrame, state: Snapshot) -> DataFrame:
    """Take one Newton step per unconverged group, or bisect if the step would leave the bracket.

    The sum of clipped residuals (``pull``) is linear in the centre until an amount crosses the
    clipping threshold, so a step shorter than the distance to the nearest crossing (``slack``)
    gives the exact solution.
    """
    state_columns = state.rows.columns
    group_stats = (
        join_lookup(amounts, state, REGION_MONTH)
        .filter("NOT settled")
        .groupBy(*REGION_MONTH)
        .agg(
            *(
                F.expr(f"first({name}) AS {name}")
                for name in state_columns
                if name not in REGION_MONTH
            ),
            F.expr("sum(n * greatest(-reach, least(reach, amount - centre))) AS pull"),
            F.expr("sum(if(abs(amount - centre) <= reach, n, 0)) AS slope"),
            F.expr("min(abs(abs(amount - centre) - reach)) AS slack"),
        )
    )
    bracket_updates = {
        "step": "pull / greatest(slope, 1)",
        "at_least": "if(pull > 0, centre, at_least)",
        "at_most": "if(pull < 0, centre, at_most)",
    }
    midpoint = "at_least / 2 + at_most / 2"
    has_converged = (
        "abs(step) <= greatest(slack, 1e-10 * spread) OR centre + step = centre"
    )
    in_bracket = "at_least < centre + step AND centre + step < at_most"
    centre_updates = {
        "centre": f"if({has_converged} OR {in_bracket}, centre + step, {midpoint})",
        "settled": f"{has_converged} OR NOT (at_least < {midpoint} AND {midpoint} < at_most)",
    }
    for updates in (bracket_updates, centre_updates):
        group_stats = group_stats.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )
    return group_stats.select(*state_columns)

"""Bootstrap confidence intervals for the amount trend that reflect the skew of the amounts."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardsight.functions.draws import DEFAULT_SEED, ticket
from wardsight.operators.detection import aggregate_moments
from wardsight.operators.evaluation import Histogram, solve_per_group
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import mean_of, stddev_of
from wardsight.operators.ranking import log_bin
from wardsight.reports.charts import TREND_KEYS, select_chart_amounts

_RESOLUTION = 32
_PIECES = 500
_CI_SCHEMA = "n_lines bigint, mean_amount double, ci_low double, ci_high double"


def bootstrap_trend(
    labels: DataFrame, resamples: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the same trend as ``compute_amount_trend``, with a 95% percentile bootstrap interval.

    Resampling a group is equivalent to drawing multinomial counts for its amounts, so it runs on a
    histogram and its cost is independent of the row count. All groups use the same fine binning,
    and each bin is represented by two amounts that preserve its mean and standard deviation.
    """
    amounts = select_chart_amounts(labels)
    bounds = amounts.groupBy(*TREND_KEYS).agg(
        expr("min(amount) AS low"), expr("max(amount) AS high")
    )
    linear_bin_sql = f"floor(try_divide(amount - low, high - low) * {_PIECES})"
    binned = join_lookup(amounts, bounds, TREND_KEYS).withColumns(
        {"scale": log_bin("amount", _RESOLUTION), "piece": expr(linear_bin_sql)}
    )
    bins = aggregate_moments(binned, [*TREND_KEYS, "scale", "piece"]).select(
        *TREND_KEYS,
        "moments.n",
        "moments.low",
        "moments.high",
        mean_of("moments").alias("mean"),
        stddev_of("moments").alias("stddev"),
        ticket(seed, *TREND_KEYS).alias("ticket"),
    )
    return solve_per_group(
        bins, TREND_KEYS, "low", _bootstrap_group, _CI_SCHEMA, resamples=resamples
    )


def _bootstrap_group(histogram: Histogram, resamples: int) -> dict[str, Any]:
    """Return the row count, mean and bootstrap confidence interval of one group."""
    counts = histogram["n"]
    means = histogram["mean"]
    stddevs = histogram["stddev"]
    n_lines = int(counts.sum())
    mean = float(np.clip(counts @ means / n_lines, means[0], means[-1]))
    if n_lines == 1:
        return {"n_lines": 1, "mean_amount": mean, "ci_low": None, "ci_high": None}

    rng = np.random.default_rng(int(histogram["ticket"][0]) % 2**64)
    # One of a bin's two amounts is its minimum, so bins with up to two distinct values are exact.
    gaps = means - histogram["low"]
    odds = np.divide(stddevs, gaps, out=np.zeros(len(gaps)), where=gaps > 0) ** 2
    # Round to float32 so that row-order noise in the standard deviations does not affect the draws.
    p_upper = counts / n_lines * (1 / (1 + odds)).astype(np.float32)
    draw_counts = rng.multinomial(
        n_lines, np.append(counts / n_lines - p_upper, p_upper), resamples
    )
    mean_shifts = (
        draw_counts
        @ (np.append(histogram["low"], means + gaps * odds) - mean)
        / n_lines
    )
    low_shift, high_shift = np.percentile(mean_shifts, [2.5, 97.5])
    return {
        "n_lines": n_lines,
        "mean_amount": mean,
        "ci_low": np.clip(mean + low_shift, histogram["low"].min(), mean),
        "ci_high": np.clip(mean + high_shift, mean, histogram["high"].max()),
    }

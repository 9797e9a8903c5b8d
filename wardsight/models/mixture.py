"""Per-region price model: a two-component Gaussian mixture of ln(amount)."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardsight.operators.evaluation import Histogram, solve_per_group
from wardsight.operators.joins import join_lookup

_PARAMETERS = ("low_weight", "low_mean", "low_stddev", "high_mean", "high_stddev")
_BINS_PER_UNIT = 100
# A fit converges when no run's log-likelihood improves much and the best run's parameters are stable.
_MIN_GAIN = 1e-7
_PARAMETER_TOLERANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-13


def fit_amount_mixture(
    bills: DataFrame, min_rows: int = 100, min_stddev: float = 0.1
) -> DataFrame:
    """Fit a two-component mixture for each region with enough positive amounts and variance.

    Expectation maximization (EM) runs on a fine-grained histogram of each region, so it scans the
    bills once regardless of the iteration count. A second pass computes the exact mean
    ``log_likelihood``. The job fails if a region has no converged fit better than a single Gaussian.
    """
    log_amounts = bills.filter("amount > 0").selectExpr("region", "ln(amount) AS x")
    bins = log_amounts.groupBy(
        "region", expr(f"floor(x * {_BINS_PER_UNIT}) AS cell")
    ).agg(expr("count(*) AS n"), expr("avg(x) AS mean"), expr("var_pop(x) AS variance"))
    schema = ", ".join(f"{name} double" for name in _PARAMETERS)
    fits = solve_per_group(
        bins,
        ["region"],
        "cell",
        _fit_region_mixture,
        schema,
        min_rows=min_rows,
        min_stddev=min_stddev,
    ).dropna()

    def log_density_sql(component: str, weight: str) -> str:
        scale = f"{weight} / ({component}_stddev * sqrt(2 * pi()))"
        return f"ln({scale}) - pow((x - {component}_mean) / {component}_stddev, 2) / 2 AS {component}"

    log_sum_exp_sql = "greatest(low, high) + log1p(exp(-abs(low - high)))"
    return (
        join_lookup(log_amounts, fits, ["region"])
        .selectExpr(
            "*",
            log_density_sql("low", "low_weight"),
            log_density_sql("high", "(1 - low_weight)"),
        )
        .groupBy("region")
        .agg(
            expr("count(*) AS n_rows"),
            *(expr(f"first({name}) AS {name}") for name in _PARAMETERS),
            expr(f"avg({log_sum_exp_sql}) AS log_likelihood"),
        )
    )


def _fit_region_mixture(
    histogram: Histogram, min_rows: int, min_stddev: float
) -> dict[str, Any]:
    """Return the best of several EM runs for a region. Arrays are indexed by run, component and bin."""
    n = histogram["n"]
    x = histogram["mean"]
    bin_variance = histogram["variance"]
    bin_weights = n / n.sum()
    variance = (bin_weights * (bin_variance + (x - bin_weights @ x) ** 2)).sum()
    if n.sum() < min_rows or np.sqrt(variance) <= min_stddev:
        return dict.fromkeys(_PARAMETERS)

    gaussian_loglik = -np.log(2 * np.pi * np.e * variance) / 2
    # Initialize the runs' first component from the bottom 10%, 50% and 95%, and the middle 60%.
    rank = np.cumsum(bin_weights) - bin_weights / 2
    initial = np.where(
        [rank < 0.1, rank < 0.5, rank < 0.95, abs(rank - 0.5) < 0.3], 0.999, 0.001
    )
    responsibilities = np.stack([initial, 1 - initial], axis=1)
    loglik = np.full(len(initial), -np.inf)
    while True:
        mass = np.maximum(responsibilities, 1e-12) * bin_weights
        weights = mass.sum(axis=2, keepdims=True)
        means = (mass * x).sum(axis=2, keepdims=True) / weights
        squared_errors = bin_variance + (x - means) ** 2
        stddevs = np.sqrt(
            (mass * squared_errors).sum(axis=2, keepdims=True) / weights
        ).clip(min_stddev)
        log_joint = np.log(
            weights / (stddevs * np.sqrt(2 * np.pi))
        ) - squared_errors / (2 * stddevs**2)
        log_density = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
        responsibilities = np.exp(log_joint - log_density[:, None])
        prev_loglik = loglik
        loglik = (log_density * bin_weights).sum(axis=1)
        best, gain = loglik.argmax(), (loglik - prev_loglik).max()
        if gain < _MIN_GAIN and loglik[best] > gaussian_loglik + _ROUNDING_TOLERANCE:
            next_weights = responsibilities[best] @ bin_weights
            next_means = responsibilities[best] @ (bin_weights * x) / next_weights
            deltas = next_weights - weights[best, :, 0], next_means - means[best, :, 0]
            if np.abs(deltas).max() < _PARAMETER_TOLERANCE:
                break
        if not gain > _ROUNDING_TOLERANCE:
            raise ArithmeticError(
                "no settled mixture fits these amounts better than one normal"
            )

    weights, means, stddevs = (
        values[best, :, 0] for values in (weights, means, stddevs)
    )
    low, high = means.argsort()
    params = (
        weights[low] / weights.sum(),
        means[low],
        stddevs[low],
        means[high],
        stddevs[high],
    )
    return dict(zip(_PARAMETERS, params))

"""Exact sums and sums of squares that support retracting amounts without rounding error.

Subtracting a very large amount from a floating-point sum of squares causes catastrophic
cancellation. Instead, each amount is represented as a 17-digit decimal significand and an exponent,
and significands are summed as integers per exponent. Each significand is split into upper and lower
halves so that products stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardsight.operators.evaluation import (
    Histogram,
    with_columns_evaluated_once,
    solve_per_group,
)

_SPLIT_BASE = 10**9
_TERMS = {
    "n": "1",
    "upper": "upper",
    "lower": "lower",
    "upper_squared": "upper * upper",
    "crossed": "upper * lower",
    "lower_squared": "lower * lower",
}

SUMS_SCHEMA = ", ".join(
    ["exponent int", *(f"{name} decimal(38, 0)" for name in _TERMS)]
)


def compute_exact_terms(df: DataFrame, keys: Sequence[str], sign: int = 1) -> DataFrame:
    """Return each finite ``amount``'s contribution to its key's sums; a sign of -1 retracts it."""
    formatted = with_columns_evaluated_once(
        df, text=expr("split(format_string('%.16e', amount), 'e')")
    )
    significand = "bigint(replace(text[0], '.'))"
    decomposed = formatted.selectExpr(
        *keys,
        "int(text[1]) - 16 AS exponent",
        f"{significand} DIV {_SPLIT_BASE} AS upper",
        f"{significand} % {_SPLIT_BASE} AS lower",
    )
    terms = (
        f"cast({sign} * {term} AS decimal(38, 0)) AS {name}"
        for name, term in _TERMS.items()
    )
    return decomposed.selectExpr(*keys, "exponent", *terms)


def add_up(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate terms or partial sums by key and exponent, dropping groups with a zero count."""
    sums = terms.groupBy(*keys, "exponent").agg(
        *(F.sum(name).alias(name) for name in _TERMS)
    )
    return sums.filter("n <> 0")


def statistics_from_sums(
    sums: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return each key's count as ``count_column``, and ``mean`` and ``stddev`` to six decimals."""
    stats = solve_per_group(
        sums,
        keys,
        "exponent",
        _compute_group_statistics,
        "n bigint, mean double, stddev double",
    )
    rounded = (F.round(name, 6).alias(name) for name in ("mean", "stddev"))
    return stats.select(*keys, col("n").alias(count_column), *rounded)


def _compute_group_statistics(sums: Histogram) -> dict[str, Any]:
    n = total = sum_squares = 0
    for exponent, *terms in zip(
        sums["exponent"].tolist(), *(sums[name] for name in _TERMS)
    ):
        count, upper, lower, upper_squared, cross_term, lower_squared = map(int, terms)
        scale = Fraction(10) ** exponent
        n += count
        total += (upper * _SPLIT_BASE + lower) * scale
        sum_squares += (
            upper_squared * _SPLIT_BASE**2
            + 2 * cross_term * _SPLIT_BASE
            + lower_squared
        ) * scale**2
    variance = sum_squares / n - (total / n) ** 2
    stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
    return {"n": n, "mean": float(total / n), "stddev": float(stddev)}

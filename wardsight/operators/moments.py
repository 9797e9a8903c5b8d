"""Count, mean and variance of amounts, as partial aggregates that can be stored and merged.

A ``moments`` struct has these fields:

``n``             the number of amounts
``origin``        an integer near their mean
``nanos``         the sum of their offsets from the origin, in billionths
``variance``      their population variance, divided by ``SCALING_FACTOR`` squared if any amount
                  reaches ``SCALING_THRESHOLD`` in magnitude
``low, high``     the minimum and maximum

Floating-point sums are order-dependent, and means of monetary amounts often fall exactly between
two six-decimal values, so a baseline computed with ``avg`` varies with the partitioning. Instead,
each amount is split into integer components (blocks, units and billionths), whose sums are exact.
Centering on a nearby origin also preserves the variance of very large, nearly equal amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardsight.functions.text import quoted

MOMENTS_TYPE = "struct<n: bigint, origin: double, nanos: double, variance: double, low: double, high: double>"

# Amounts at or above this magnitude are scaled down first so that their squares cannot overflow.
SCALING_THRESHOLD = 1e100
SCALING_FACTOR = 2.0**600

_BLOCK = 2**20


def _scale_factor_sql(low: str, high: str) -> str:
    return (
        f"if(greatest(-{low}, {high}) >= {SCALING_THRESHOLD}D, {SCALING_FACTOR}D, 1D)"
    )


def moments(value: str) -> Column:
    """Aggregate a SQL expression of type double into a moments struct, ignoring nulls."""
    block = f"rint(({value}) / {_BLOCK})"
    remainder = f"(({value}) - {block} * {_BLOCK})"
    origin_block = f"rint(sum({block}) / count({value}))"
    units = f"(sum({block}) - count({value}) * {origin_block}) * {_BLOCK} + sum(rint({remainder}))"
    is_single_block = f"rint(min({value}) / {_BLOCK}) = rint(max({value}) / {_BLOCK})"
    return expr(f"""struct(
            count({value}) AS n,
            {origin_block} * {_BLOCK} AS origin,
            ({units}) * 1e9 + sum(rint(({remainder} - rint({remainder})) * 1e9)) AS nanos,
            CASE WHEN {_scale_factor_sql(f"min({value})", f"max({value})")} > 1
                 THEN var_pop(({value}) / {SCALING_FACTOR}D)
                 WHEN {is_single_block} THEN var_pop({remainder})
                 ELSE var_pop({value}) END AS variance,
            min({value}) AS low,
            max({value}) AS high)""")


def moments_without(column: str, value: str) -> Column:
    """Return leave-one-out moments excluding ``value``, which must be one of the amounts.

    ``low`` and ``high`` are not recomputed and remain outer bounds.
    """
    n = f"{column}.n"
    offset = f"({value} - {column}.origin)"
    scale = _scale_factor_sql(f"{column}.low", f"{column}.high")
    deviation = f"({offset} - {column}.nanos / ({n} * 1e9)) / {scale}"
    n_remaining = f"nullif({n} - 1, 0)"
    variance = f"({column}.variance - pow({deviation}, 2) / {n_remaining}) * {n} / {n_remaining}"
    return expr(f"""struct(
            {n} - 1 AS n,
            {column}.origin,
            {column}.nanos - rint({offset} * 1e9) AS nanos,
            greatest({variance}, 0D) AS variance,
            {column}.low,
            {column}.high)""")


def mean_of(column: str) -> Column:
    """Return the unrounded mean of a moments struct."""
    mean = f"{column}.origin + {column}.nanos / ({column}.n * 1e9)"
    return expr(f"least(greatest({mean}, {column}.low), {column}.high)")


def stddev_of(column: str) -> Column:
    """Return the unrounded population standard deviation, exactly 0 if all amounts are equal."""
    low, high = f"{column}.low", f"{column}.high"
    return expr(
        f"if({low} = {high}, 0D, sqrt({column}.variance) * {_scale_factor_sql(low, high)})"
    )


def pool(parts: DataFrame, keys: Sequence[str], *others: Column) -> DataFrame:
    """Merge the partial ``moments`` of each key, as if their amounts were aggregated together.

    Expects few rows per key. ``others`` are additional aggregates over ``parts``.
    """
    window = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    total = f"sum(moments.origin * moments.n + moments.nanos / 1e9) {window}"
    return (
        parts.withColumn("_origin", expr(f"rint({total} / sum(moments.n) {window})"))
        .groupBy(*keys)
        .agg(_pool_moments().alias("moments"), *others)
    )


def pool_preceding_moments(
    parts: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Replace each row's ``moments`` with the pooled moments of all preceding rows for its key."""
    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {quoted(order_column)}"
    )
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    first_mean = f"first(moments.origin + moments.nanos / (moments.n * 1e9)) OVER ({window_spec})"
    return (
        parts.withColumn("_origin", expr(f"rint({first_mean})"))
        .withColumn("moments", _pool_moments(preceding_window))
        .drop("_origin")
    )


def _pool_moments(window: str = "") -> Column:
    """Merge moments about the shared ``_origin``, summing within- and between-group variance."""
    nanos = "(moments.nanos + moments.n * (moments.origin - _origin) * 1e9)"
    n = f"sum(moments.n) {window}"
    low = f"min(moments.low) {window}"
    high = f"max(moments.high) {window}"

    def variance_sql(scale: float) -> str:
        rescale_factor = (
            f"pow({_scale_factor_sql('moments.low', 'moments.high')} / {scale}D, 2)"
        )
        within = f"sum(moments.n * moments.variance * {rescale_factor}) {window}"
        sum_squares = f"sum(pow({nanos} / {1e9 * scale}D, 2) / moments.n) {window}"
        between = f"greatest({sum_squares} - pow(sum({nanos}) {window} / {1e9 * scale}D, 2) / {n}, 0D)"
        return f"({within} + {between}) / {n}"

    return expr(f"""struct(
            coalesce({n}, 0) AS n,
            first(_origin) {window} AS origin,
            sum({nanos}) {window} AS nanos,
            if({_scale_factor_sql(low, high)} > 1, {variance_sql(SCALING_FACTOR)}, {variance_sql(1.0)}) AS variance,
            {low} AS low,
            {high} AS high)""")

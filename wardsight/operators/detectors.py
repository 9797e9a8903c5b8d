"""Variants of the z-score detector that use different baselines.

All take the output of ``filter_usable_bills`` and preserve its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    ln,
    log1p,
    struct,
    when,
)

from wardsight.operators.bills import REGION_MONTH
from wardsight.operators.detection import (
    DEFAULT_THRESHOLD,
    moments_to_baseline,
    compute_baseline,
    label,
    aggregate_moments,
    with_labels,
)
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import moments, moments_without, pool
from wardsight.workspace import checkpoint

CASE_MIX_KEYS = ("region", "admission_year", "medical_condition", "admission_type")


def label_with_fallback(
    bills: DataFrame, min_rows: int = 30, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each bill against the most granular baseline with at least ``min_rows`` rows.

    ``baseline_level`` is ``hospital_month``, ``region_month`` or, as the last fallback, ``region``.
    """

    def to_baseline(moments_df: DataFrame, level: str) -> DataFrame:
        stat_cols = ("n_baseline", "mean", "stddev")
        baseline_struct = struct(lit(level).alias("baseline_level"), *stat_cols)
        return (
            moments_to_baseline(moments_df)
            .withColumn(f"by_{level}", baseline_struct)
            .drop(*stat_cols)
        )

    has_min_rows = f"moments.n >= {min_rows}"
    hospital_keys = ("hospital", *REGION_MONTH)
    hospital_moments = aggregate_moments(
        bills.filter("hospital IS NOT NULL"), hospital_keys
    ).filter(has_min_rows)
    monthly_moments = checkpoint(aggregate_moments(bills, REGION_MONTH))

    df = join_lookup(
        bills, to_baseline(hospital_moments, "hospital_month"), hospital_keys, "left"
    )
    df = join_lookup(
        df,
        to_baseline(monthly_moments.filter(has_min_rows), "region_month"),
        REGION_MONTH,
        "left",
    )
    df = join_lookup(
        df, to_baseline(pool(monthly_moments, ["region"]), "region"), ["region"]
    )
    most_granular = coalesce("by_hospital_month", "by_region_month", "by_region")
    bills_with_baseline = df.withColumn("baseline", most_granular).select(
        *bills.columns, "baseline.*"
    )
    return with_labels(bills_with_baseline, threshold=threshold)


def label_by_case_mix(
    bills: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each bill against stays with the same region, year, condition and admission type.

    ``monthly_anomaly`` holds the standard monthly detector's flag, for comparison.
    """
    monthly_labels = label(
        bills, compute_baseline(bills, REGION_MONTH), REGION_MONTH, threshold=threshold
    )
    df = monthly_labels.select(
        *bills.columns, col("is_anomaly").alias("monthly_anomaly")
    )
    return label(
        df, compute_baseline(bills, CASE_MIX_KEYS), CASE_MIX_KEYS, threshold=threshold
    )


def label_leave_one_out(
    bills: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each bill against the other bills in its region and month; requires at least two others.

    A bill is normally subtracted from its group's moments. A group's unique maximum or minimum may
    account for nearly all of the variance, and subtracting it would cause catastrophic
    cancellation, so the moments excluding each of these two are aggregated directly.
    """
    ranges = bills.groupBy(*REGION_MONTH).agg(
        F.min("amount").alias("lowest"), F.max("amount").alias("highest")
    )
    group_moments = (
        join_lookup(bills, ranges, REGION_MONTH)
        .groupBy(*REGION_MONTH)
        .agg(
            moments("amount").alias("whole"),
            moments("if(amount < highest, amount, NULL)").alias("lower"),
            moments("if(amount > lowest, amount, NULL)").alias("upper"),
        )
    )
    peer_moments = (
        when(expr("amount = whole.high AND lower.n = whole.n - 1"), col("lower"))
        .when(expr("amount = whole.low AND upper.n = whole.n - 1"), col("upper"))
        .otherwise(moments_without("whole", "amount"))
    )
    df = join_lookup(bills, group_moments, REGION_MONTH).select(
        *bills.columns, peer_moments.alias("moments")
    )
    return with_labels(moments_to_baseline(df, min_rows=2), threshold=threshold)


def label_by_trailing_window(
    bills: DataFrame, months: int = 12, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each bill against its region's preceding calendar months. No history gives a null label."""
    target_months = expr(
        f"explode(transform(sequence(1, {months}), k -> add_months(month, k)))"
    )
    partial_moments = aggregate_moments(bills, REGION_MONTH).withColumn(
        "month", target_months
    )
    baseline = moments_to_baseline(pool(partial_moments, REGION_MONTH))
    labels = label(
        bills, baseline, REGION_MONTH, threshold=threshold, keep_unmatched=True
    )
    return labels.fillna({"n_baseline": 0})


def find_stay_amount_outliers(
    bills: DataFrame, min_distance_squared: float = 9.21, min_rows: int = 10
) -> DataFrame:
    """Find bivariate outliers in amount and ``nights`` within each region and condition.

    ``distance_squared`` is the squared Mahalanobis distance on log scales. The default threshold is
    the 99th percentile for normally distributed data. Small or collinear groups are skipped.
    """
    keys = ("region", "medical_condition")
    points = (
        bills.filter("amount > 0 AND discharge_date >= admission_date")
        .withColumn("nights", datediff("discharge_date", "admission_date"))
        .withColumns({"x": ln("amount"), "y": log1p("nights")})
    )
    group_stats = (
        points.groupBy(*keys)
        .agg(
            expr("count(*) AS n"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("var_pop(x) AS xx"),
            expr("var_pop(y) AS yy"),
            expr("covar_pop(x, y) AS xy"),
        )
        .withColumn("determinant", expr("xx * yy - xy * xy"))
        .filter(f"n >= {min_rows} AND determinant >= 1e-9")
    )
    distance_squared = expr(
        "(yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / determinant"
    )
    return (
        join_lookup(points, group_stats, keys)
        .selectExpr("*", "x - mean_x AS dx", "y - mean_y AS dy")
        .select(*bills.columns, "nights", distance_squared.alias("distance_squared"))
        .filter(col("distance_squared") >= min_distance_squared)
    )

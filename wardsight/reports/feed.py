"""Data quality issues in the typed feed that distort baselines: misspelled regions and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lower

from wardsight.functions.names import strip_whitespace
from wardsight.operators.joins import join_lookup


def find_unlisted_regions(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Find regions in the scored bills that are missing from ``weights``, with anomaly counts.

    A misspelled region forms tiny groups of its own, whose bills are flagged for zero variance.
    ``likely_region`` is the listed region, if any, that matches after trimming and lowercasing.
    """
    normalized = lower(strip_whitespace(col("region")))
    totals = scored.groupBy("region").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(is_anomaly) AS anomaly_count"),
        expr("count_if(stddev = 0) AS n_zero_spread"),
    )
    unlisted = join_lookup(totals, weights.select("region"), ["region"], "anti")
    lookup = weights.groupBy(normalized.alias("folded")).agg(
        expr("min(region) AS likely_region")
    )
    matched = join_lookup(
        unlisted.withColumn("folded", normalized), lookup, ["folded"], "left"
    )
    return matched.select(
        "region", "likely_region", "n_rows", "anomaly_count", "n_zero_spread"
    )


def sweep_grace_periods(
    bills: DataFrame, grace_days: Sequence[int] = (0, 7, 14, 30, 60, 90, 180, 365)
) -> DataFrame:
    """Summarize usable bills that would miss the month-end close, per region and grace period."""
    delay_days = expr("datediff(date(received_at), last_day(admission_date))")
    metrics_sql = ", ".join(
        f"""struct({days} AS grace_days, count_if(delay > {days}) AS n_late,
                   sum(if(delay > {days}, amount, 0D)) AS late_amount)"""
        for days in grace_days
    )
    return (
        bills.withColumn("delay", delay_days)
        .groupBy("region")
        .agg(expr("count(*) AS n_rows"), expr(f"array({metrics_sql}) AS outcomes"))
        .select("*", inline("outcomes"))
        .select("region", "grace_days", "n_rows", "n_late", "late_amount")
        .withColumn("late_share", expr("n_late / n_rows"))
    )

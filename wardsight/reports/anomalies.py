"""Anomaly reports by region and time period. ``scored`` is the output of ``score_bills``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from wardsight.functions.dates import month_index
from wardsight.operators.bills import (
    REGION_MONTH,
    get_latest_deliveries,
    year_month_column,
    score_bills,
    filter_usable_bills,
)
from wardsight.operators.joins import join_lookup
from wardsight.operators.robust import (
    QUARTILES,
    compute_median_and_mad,
    with_iqr_fences,
    with_robust_z,
)
from wardsight.workspace import checkpoint

DASHBOARD_DIMENSIONS = ("region", "admission_year", "admission_type", "insurer")


def count_rows_and_anomalies(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows`` and ``anomaly_count`` grouped by ``keys``."""
    agg_exprs = expr("count(*) AS n_rows"), expr(
        "count_if(is_anomaly) AS anomaly_count"
    )
    return scored.groupBy(*keys).agg(*agg_exprs)


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
) -> DataFrame:
    """Count the anomalies per region at each z-score threshold in a single pass."""
    count_structs = ", ".join(
        f"""struct({threshold}D AS threshold,
                   count_if(stddev <> 0 AND z_score >= {threshold}D) AS n_high,
                   count_if(stddev <> 0 AND z_score <= -{threshold}D) AS n_low)"""
        for threshold in thresholds
    )
    return (
        scored.groupBy("region")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(stddev = 0) AS n_zero_spread"),
            expr(f"array({count_structs}) AS counts"),
        )
        .select("*", inline("counts"))
        .select("region", "threshold", "n_rows", "n_zero_spread", "n_high", "n_low")
        .withColumn("anomaly_rate", expr("(n_zero_spread + n_high + n_low) / n_rows"))
    )


def compare_detectors(bills: DataFrame) -> DataFrame:
    """Count and sum usable bills by region and by their z-score, median/MAD and IQR fence flags."""
    scored = score_bills(bills).withColumnRenamed("is_anomaly", "by_zscore")
    with_robust_stats = join_lookup(
        scored, compute_median_and_mad(bills, also=QUARTILES), REGION_MONTH
    )
    labelled = with_iqr_fences(with_robust_z(with_robust_stats, flag="by_median"))
    flag_columns = "by_zscore", "by_median", expr("side IS NOT NULL AS by_fence")
    agg_exprs = expr("count(*) AS n_rows"), expr("sum(amount) AS total_amount")
    return labelled.groupBy("region", *flag_columns).agg(*agg_exprs)


def build_dashboard_cube(
    scored: DataFrame, dimensions: Sequence[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Aggregate totals for every subset of the dimensions.

    ``rollup_mask`` has a bit set for each rolled-up dimension, with the first dimension as the
    most significant bit. Bills are pre-aggregated at the finest grain so that the cube expands
    the aggregated rows rather than every bill.
    """
    measures = {
        "n_rows": "count(*)",
        "total_amount": "sum(amount)",
        "anomaly_count": "count_if(is_anomaly)",
        "anomaly_amount": "sum(if(is_anomaly, amount, 0D))",
    }
    return (
        scored.groupBy(*dimensions)
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS rollup_mask"),
            *(expr(f"sum({name}) AS {name}") for name in measures),
        )
        .select("rollup_mask", *dimensions, *measures)
    )


def compute_monthly_trend(scored: DataFrame) -> DataFrame:
    """Compute each region's monthly anomaly rate along with lagged and rolling rates.

    Window frames span calendar months rather than rows.
    """
    region_window = Window.partitionBy("region").orderBy(month_index("month"))

    def compute_rate(start_offset: int, end_offset: int) -> Column:
        frame = region_window.rangeBetween(start_offset, end_offset)
        return F.sum("anomaly_count").over(frame) / F.sum("n_rows").over(frame)

    return count_rows_and_anomalies(scored, *REGION_MONTH).select(
        "region",
        year_month_column(),
        "n_rows",
        "anomaly_count",
        expr("anomaly_count / n_rows AS anomaly_rate"),
        compute_rate(-1, -1).alias("previous_month_rate"),
        compute_rate(-12, -12).alias("previous_year_rate"),
        compute_rate(-2, 0).alias("three_month_rate"),
        F.sum("anomaly_count").over(region_window).alias("anomalies_to_date"),
    )


def compute_duplicate_impact(billings: DataFrame) -> DataFrame:
    """Compare each region's row and anomaly counts before and after deduplication.

    Deduplication keeps the latest delivery of each bill and all rows with a null ``bill_id``.
    """
    columns = ("region", "admission_date", "amount")
    null_id_bills = billings.filter("bill_id IS NULL").select(*columns)
    deduplicated = (
        get_latest_deliveries(billings, *columns).select(*columns).union(null_id_bills)
    )

    def count_by_region(df: DataFrame, suffix: str) -> DataFrame:
        renames = {"n_rows": f"rows_{suffix}", "anomaly_count": f"anomalies_{suffix}"}
        return count_rows_and_anomalies(
            score_bills(filter_usable_bills(df)), "region"
        ).withColumnsRenamed(renames)

    # Scoring reads its input twice, so checkpoint to avoid recomputing the deduplication.
    comparison = join_lookup(
        count_by_region(billings, "all"),
        count_by_region(checkpoint(deduplicated), "kept"),
        ["region"],
        "left",
    )
    return comparison.fillna(0)

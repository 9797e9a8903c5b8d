"""Distributions of billed amounts per region and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardsight.operators.bills import REGION_YEAR
from wardsight.operators.detection import aggregate_moments
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import mean_of
from wardsight.operators.ranking import exact_quantiles, with_histogram_bins


def compute_amount_distribution(bills: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of usable bills per region and year."""
    levels = {"q1": 0.25, "median_amount": 0.5, "q3": 0.75}
    quartiles = exact_quantiles(bills, REGION_YEAR, "amount", levels)
    return join_lookup(
        quartiles, aggregate_moments(bills, REGION_YEAR), REGION_YEAR
    ).select(
        *REGION_YEAR,
        "n_rows",
        mean_of("moments").alias("mean_amount"),
        expr("moments.low AS min_amount"),
        *levels,
        expr("moments.high AS max_amount"),
    )


def compute_amount_histogram(scored: DataFrame, bin_width: float = 1000.0) -> DataFrame:
    """Count scored bills and anomalies per region, year and amount bin, with each bin's share."""
    # Modulo is exact, whereas division rounds and could put an amount in the next bin.
    remainder = f"amount % {bin_width}D"
    bin_start = expr(
        f"amount - {remainder} - if({remainder} < 0, {bin_width}D, 0D) AS band_start"
    )
    row_share = expr("n_rows / sum(n_rows) OVER (PARTITION BY region, admission_year)")
    return (
        scored.groupBy(*REGION_YEAR, bin_start)
        .agg(expr("count(*) AS n_rows"), expr("count_if(is_anomaly) AS anomaly_count"))
        .withColumn("row_share", row_share)
    )


def compute_yearly_ks_distance(bills: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each region's consecutive years.

    Both years share the same bins. Bin counts give the gap between the empirical CDFs at each
    bin's upper edge, and a bound on the gap within it. Only bins that could contain the maximum
    are sorted. The distance is returned as ``max_gap``.
    """
    year_pairs_sql = """inline(array(
        struct(admission_year, true AS is_current),
        struct(admission_year + 1 AS admission_year, false AS is_current)))"""
    # Use fine bins for a tight bound, since CDF gaps between years are only a few percent.
    paired = bills.selectExpr("region", "amount", year_pairs_sql)
    binned = with_histogram_bins(paired, REGION_YEAR, "amount", resolution=128)
    bin_keys = [*REGION_YEAR, "below"]
    count_exprs = expr("count_if(is_current) AS new"), expr(
        "count_if(NOT is_current) AS old"
    )
    year_partition = "PARTITION BY region, admission_year"

    bins = (
        binned.groupBy(*bin_keys)
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"sum(new) OVER ({year_partition}) AS n_rows",
            f"sum(old) OVER ({year_partition}) AS n_previous",
            f"sum(new) OVER ({year_partition} ORDER BY below) - new AS new_below",
            f"sum(old) OVER ({year_partition} ORDER BY below) - old AS old_below",
        )
        .filter("n_rows > 0 AND n_previous > 0")
    )
    max_edge_gap_sql = f"max({_cdf_gap_sql('new', 'old')}) OVER ({year_partition})"
    candidate_bins = (
        bins.withColumn("widest", expr(max_edge_gap_sql))
        .filter(
            f"greatest({_cdf_gap_sql('new', '0')}, {_cdf_gap_sql('0', 'old')}) >= widest"
        )
        .drop("new", "old", "widest")
    )
    running_window = f"OVER ({year_partition}, below ORDER BY amount)"
    return (
        join_lookup(binned, candidate_bins, bin_keys)
        .groupBy(*candidate_bins.columns, "amount")
        .agg(*count_exprs)
        .withColumn(
            "gap",
            expr(
                _cdf_gap_sql(f"sum(new) {running_window}", f"sum(old) {running_window}")
            ),
        )
        .groupBy(*REGION_YEAR, "n_rows", "n_previous")
        .agg(expr("max(gap) AS max_gap"))
    )


def _cdf_gap_sql(current_count: str, previous_count: str) -> str:
    """Build SQL for the gap between two years' CDFs, given their running counts within a bin."""
    return f"abs((new_below + {current_count}) / n_rows - (old_below + {previous_count}) / n_previous)"

"""Chart datasets built from stored labels. Inputs use the output schema of ``parse_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, lit

from wardsight.operators.detection import DEFAULT_THRESHOLD, aggregate_moments
from wardsight.operators.enrichment import attach_population
from wardsight.operators.moments import mean_of, stddev_of
from wardsight.operators.ranking import with_global_row_number

TREND_KEYS = ("region", "month_start")


def select_chart_amounts(labels: DataFrame) -> DataFrame:
    """Select ``region, month_start, amount`` from labels with a valid month and amount."""
    return labels.select(*TREND_KEYS, "amount").dropna(subset=["month_start", "amount"])


def compute_amount_trend(labels: DataFrame) -> DataFrame:
    """Compute the mean amount per region and month, with a 95% confidence interval.

    The interval uses the normal approximation and is null for groups with only one row.
    """
    summaries = aggregate_moments(select_chart_amounts(labels), TREND_KEYS).select(
        *TREND_KEYS,
        expr("moments.n AS n_lines"),
        mean_of("moments").alias("mean_amount"),
        stddev_of("moments").alias("stddev"),
    )
    margin_sql = "if(n_lines > 1, 1.96D * stddev / sqrt(n_lines), NULL)"
    return summaries.selectExpr(
        "* EXCEPT (stddev)",
        f"mean_amount - {margin_sql} AS ci_low",
        f"mean_amount + {margin_sql} AS ci_high",
    )


def build_zscore_series(
    labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return labels with a valid month and z-score, adding upper and lower threshold columns."""
    threshold_cols = {
        "upper_threshold": lit(float(threshold)),
        "lower_threshold": lit(-float(threshold)),
    }
    points = labels.dropna(subset=["month_start", "z_score"])
    return points.drop("year_month", "amount").withColumns(threshold_cols)


def rank_regions(counts: DataFrame) -> DataFrame:
    """Add a 1-based ``rank_no`` by descending anomaly count, breaking ties by region."""
    return with_global_row_number(
        counts, [desc("anomaly_count"), asc("region")], "rank_no"
    )


def per_million(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each region's ``population``, if known, and its anomalies ``per_million`` inhabitants."""
    rate = expr("try_divide(anomaly_count * 1e6, population)")
    return attach_population(counts, weights).withColumn("per_million", rate)


def find_inconsistent_flags(
    labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find labels whose flag contradicts their z-score. ``finding`` is missed or unfounded.

    Two cases are not reported: a flagged score of 0, which zero-variance groups produce, and a
    stored score exactly at the threshold, which may be the result of rounding.
    """
    finding_sql = f"""CASE WHEN NOT is_anomaly AND abs(z_score) > {threshold}D THEN 'missed'
                       WHEN is_anomaly AND z_score <> 0 AND abs(z_score) < {threshold}D
                       THEN 'unfounded' END"""
    return labels.withColumn("finding", expr(finding_sql)).filter("finding IS NOT NULL")

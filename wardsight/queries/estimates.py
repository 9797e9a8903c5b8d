"""Low-cost approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.queries import sql
from wardsight.queries.inputs import read_scored_bills, read_usable_bills
from wardsight.reports import estimates
from wardsight.reports.hospitals import find_heavy_hitter_hospitals


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six amount percentiles per region and year in a single pass."""
    return estimates.approximate_quantiles(read_usable_bills(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and hospital counts per region-month, per region and overall."""
    return estimates.approximate_distinct_counts(read_usable_bills(spark, data_dir))


def approx_heavy_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospitals that account for at least 2% of their region's anomalies."""
    return find_heavy_hitter_hospitals(read_scored_bills(spark, data_dir)).selectExpr(
        "region", "hospital", "region_anomalies", "anomaly_count AS anomalies_estimate"
    )


HEAVY_HOSPITALS_SQL = f"""
SELECT region, hospital, (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS region_anomalies,
       count(*) AS anomalies_estimate
FROM {sql.SCORED_BILLS} WHERE is_anomaly AND hospital IS NOT NULL GROUP BY region, hospital
QUALIFY 50 * anomalies_estimate >= region_anomalies
"""


def sampled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly baseline from a 10% random sample of the bills."""
    return estimates.estimate_baseline(read_usable_bills(spark, data_dir))

"""Chart data from the label archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.detection import count_anomalies
from wardsight.queries import sql
from wardsight.queries.detection import ARCHIVE_COUNTS_SQL
from wardsight.reports import charts
from wardsight.reports.bootstrap import bootstrap_trend
from wardsight.sources.readers import read_labels
from wardsight.sources.tables import read_table, table_path


def _read_archived_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, table_path(data_dir, "label_lines"))


def amount_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per region and month, with a 95% confidence interval."""
    return charts.compute_amount_trend(_read_archived_labels(spark, data_dir))


AMOUNT_TREND_SQL = f"""
SELECT * EXCLUDE (margin), mean_amount - margin AS ci_low, mean_amount + margin AS ci_high
FROM (
    SELECT region, month_start, count(*) AS n_lines, avg(amount) AS mean_amount,
           if(n_lines > 1, 1.96 * stddev_pop(amount) / sqrt(n_lines), NULL) AS margin
    FROM {sql.STORED_LABELS} WHERE month_start IS NOT NULL AND amount IS NOT NULL
    GROUP BY region, month_start)
"""


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per region and month, with a 95% bootstrap confidence interval."""
    return bootstrap_trend(_read_archived_labels(spark, data_dir))


def zscore_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per label for a scatter plot of z-scores over time."""
    point_columns = ("line_no", "region", "month_start", "z_score", "is_anomaly")
    series = charts.build_zscore_series(_read_archived_labels(spark, data_dir))
    return series.select(*point_columns, "upper_threshold", "lower_threshold")


ZSCORE_SERIES_SQL = f"""
SELECT line_no, region, month_start, z_score, is_anomaly,
       2::DOUBLE AS upper_threshold, -2::DOUBLE AS lower_threshold
FROM {sql.STORED_LABELS} WHERE month_start IS NOT NULL AND z_score IS NOT NULL
"""


def region_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by anomaly count."""
    return charts.rank_regions(count_anomalies(_read_archived_labels(spark, data_dir)))


REGION_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY anomaly_count DESC, region)::INT AS rank_no
FROM ({ARCHIVE_COUNTS_SQL})
"""


def anomalies_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomalies per million residents, to compare regions of different sizes."""
    weights = read_table(spark, data_dir, "region_weights")
    return charts.per_million(
        count_anomalies(_read_archived_labels(spark, data_dir)), weights
    )


ANOMALIES_PER_MILLION_SQL = f"""
SELECT region, anomaly_count, population, anomaly_count * 1e6 / nullif(population, 0) AS per_million
FROM ({ARCHIVE_COUNTS_SQL}) LEFT JOIN region_weights USING (region)
"""

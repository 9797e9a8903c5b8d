"""Batch jobs that fully recompute an output and overwrite the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.bills import (
    year_month_column,
    score_bills,
    filter_unusable_bills,
    filter_usable_bills,
)
from wardsight.operators.detection import (
    DEFAULT_THRESHOLD,
    compute_baseline,
    count_anomalies,
    override_baseline,
)
from wardsight.operators.parsing import (
    check_labels,
    check_transactions,
    parse_transactions,
    rejected,
)
from wardsight.operators.quality import COUNT_PHASE
from wardsight.plans.phases import rejects_beside
from wardsight.reports import charts
from wardsight.reports.anomalies import build_dashboard_cube
from wardsight.sources import files, readers, writers
from wardsight.workspace import cached, create_snapshot


def publish_charts(
    spark: SparkSession,
    labels_path: str,
    output_folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Build the trend, z-score and ranking chart data from label files and write it as CSV."""
    output_paths = [
        f"{output_folder}/{name}" for name in ("trend", "zscores", "ranking")
    ]
    files.check_outputs(spark, [labels_path], output_paths)
    trend_path, zscores_path, ranking_path = output_paths
    with cached(readers.read_labels(spark, labels_path)) as labels:
        writers.write_records(charts.compute_amount_trend(labels), trend_path)
        writers.write_records(
            charts.build_zscore_series(labels, threshold), zscores_path
        )
        writers.write_records(
            charts.rank_regions(count_anomalies(labels)), ranking_path
        )


def publish_labels(
    spark: SparkSession,
    billings_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write usable bills with all input columns plus ``year_month, z_score, is_anomaly``.

    Unusable rows are written to ``<output_path>_rejected`` with a rejection reason.
    """
    files.check_outputs(
        spark, [billings_path], [output_path, rejects_beside(output_path)]
    )
    billings = spark.read.parquet(billings_path)
    scored_bills = score_bills(filter_usable_bills(billings), threshold)
    writers.write_table(filter_unusable_bills(billings), rejects_beside(output_path))
    labels = scored_bills.select(
        *billings.columns, year_month_column(), "z_score", "is_anomaly"
    )
    return writers.write_table(labels, output_path)


def publish_dashboard(
    spark: SparkSession,
    billings_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write a cube of bill and anomaly totals over the dashboard dimensions."""
    files.check_outputs(spark, [billings_path], [output_path])
    scored_bills = score_bills(
        filter_usable_bills(spark.read.parquet(billings_path)), threshold
    )
    return writers.write_table(build_dashboard_cube(scored_bills), output_path)


def publish_overridden_baseline(
    spark: SparkSession, input_path: str, overrides_path: str, output_path: str
) -> DataFrame:
    """Compute a baseline from enriched lines, apply manual overrides and write the result."""
    files.check_outputs(spark, [input_path, overrides_path], [output_path])
    baseline = compute_baseline(
        parse_transactions(readers.read_lines(spark, input_path))
    )
    merged = create_snapshot(
        override_baseline(baseline, readers.read_baseline(spark, overrides_path))
    )
    writers.write_baseline(merged, output_path)
    return merged.rows


def quarantine(
    spark: SparkSession, phase: str, input_path: str, output_path: str
) -> DataFrame:
    """Write the lines that a phase would reject, without running the phase."""
    files.check_outputs(spark, [input_path], [output_path])
    validate = check_labels if phase == COUNT_PHASE else check_transactions
    writers.write_rejects(
        rejected(validate(readers.read_lines(spark, input_path))), output_path
    )
    return readers.read_rejects(spark, output_path)

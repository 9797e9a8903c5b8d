"""The detection phases, run individually or as a pipeline, on tables of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.plans import phases
from wardsight.plans.detect import detect
from wardsight.queries import sql
from wardsight.sources.tables import table_path
from wardsight.workspace import new_checkpoint_path

_LABEL_COLUMNS = ("line_no", "region", "year_month", "amount", "z_score", "is_anomaly")


def build_monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the baseline for each region and month from historical lines."""
    history_path = table_path(data_dir, "history_lines")
    return phases.build_baseline(
        spark, history_path, new_checkpoint_path(spark, "baseline")
    ).rows


MONTHLY_BASELINE_SQL = (
    f"SELECT region, year_month, mean, stddev FROM {sql.HISTORY_BASELINE}"
)


def label_with_stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines against the manually maintained baseline and write the labels."""
    incoming_path = table_path(data_dir, "incoming_lines")
    baseline_path = table_path(data_dir, "baseline_lines")
    labels = phases.label_lines(
        spark, incoming_path, new_checkpoint_path(spark, "labels"), baseline_path
    )
    return labels.rows.select(*_LABEL_COLUMNS)


LABELS_BY_STORED_BASELINE_SQL = f"""
SELECT {", ".join(_LABEL_COLUMNS)}
FROM {sql.labelled_rows(sql.valid_lines("incoming_lines"), sql.STORED_BASELINE)}
"""


def count_anomalies_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per region in the label archive and write the counts."""
    labels_path = table_path(data_dir, "label_lines")
    return phases.count_labels(
        spark, labels_path, new_checkpoint_path(spark, "counts")
    ).rows


ARCHIVE_COUNTS_SQL = f"""
SELECT region, count(*) AS anomaly_count FROM {sql.STORED_LABELS} WHERE is_anomaly GROUP BY ALL
"""


def detect_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three phases: build a historical baseline, label incoming lines and count anomalies."""
    output_dir = new_checkpoint_path(spark, "detection")
    run = detect(
        spark,
        training_path=table_path(data_dir, "history_lines"),
        baseline_output=f"{output_dir}/baseline",
        scoring_path=table_path(data_dir, "incoming_lines"),
        labels_output=f"{output_dir}/labels",
        counts_output=f"{output_dir}/counts",
    )
    return run.counts.rows


COUNTS_BY_HISTORY_SQL = f"""
SELECT region, count(*) AS anomaly_count
FROM {sql.labelled_rows(sql.valid_lines("incoming_lines"), sql.HISTORY_BASELINE)}
WHERE is_anomaly GROUP BY ALL
"""


def detect_labels_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label historical lines against their own baseline, skipping the count phase."""
    history_path = table_path(data_dir, "history_lines")
    output_dir = new_checkpoint_path(spark, "detection")
    run = detect(
        spark,
        history_path,
        f"{output_dir}/baseline",
        history_path,
        f"{output_dir}/labels",
    )
    return run.labels.rows.select(*_LABEL_COLUMNS)


HISTORY_LABELS_SQL = f"""
SELECT {", ".join(_LABEL_COLUMNS)}
FROM {sql.labelled_rows(sql.valid_lines("history_lines"), sql.HISTORY_BASELINE)}
"""


def detect_with_supplied_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three phases, scoring against the manual baseline instead of the computed one."""
    output_dir = new_checkpoint_path(spark, "detection")
    run = detect(
        spark,
        training_path=table_path(data_dir, "history_lines"),
        baseline_output=f"{output_dir}/baseline",
        scoring_path=table_path(data_dir, "incoming_lines"),
        labels_output=f"{output_dir}/labels",
        counts_output=f"{output_dir}/counts",
        supplied_baseline=table_path(data_dir, "baseline_lines"),
    )
    return run.counts.rows


COUNTS_BY_STORED_BASELINE_SQL = f"""
SELECT region, count(*) AS anomaly_count FROM ({LABELS_BY_STORED_BASELINE_SQL})
WHERE is_anomaly GROUP BY ALL
"""

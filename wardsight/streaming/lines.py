"""Streaming jobs for enriched text lines with columns ``line_no, line, received_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from wardsight.operators import parsing
from wardsight.operators.detection import (
    BASELINE_KEYS,
    DEFAULT_THRESHOLD,
    label,
    aggregate_moments,
    with_statistics,
)
from wardsight.sources.readers import read_parts
from wardsight.sources.stored_table import KeyedTable, StoredTable
from wardsight.sources.writers import write_part
from wardsight.streaming.job import StreamJob
from wardsight.workspace import cached, checkpoint, create_snapshot

_LABELS_SCHEMA = """line_no bigint, region string, year_month string, amount double, z_score double,
             is_anomaly boolean"""
_COUNTS_SCHEMA = "region string, n_scored bigint, anomaly_count bigint, last_anomaly_at timestamp_ntz"
_WINDOWS_SCHEMA = (
    "region string, window_start date, n_scored bigint, anomaly_count bigint"
)
_REJECT_COUNTERS = {
    "n_malformed": parsing.MALFORMED_LINE,
    "n_invalid_fields": parsing.INVALID_FIELDS,
    "n_invalid_amount": parsing.INVALID_BILLING_AMOUNT,
}


def label_lines(
    lines: DataFrame,
    baseline: DataFrame,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Label lines and route each to ``labels``, ``rejected`` or ``without_baseline``."""
    baseline_snapshot = create_snapshot(baseline)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            accepted = parsing.filter_accepted(batch)
            scored = label(
                accepted, baseline_snapshot, threshold=threshold, keep_unmatched=True
            )
            valid = scored.drop("n_baseline", "mean", "stddev")
            unmatched = valid.filter("is_anomaly IS NULL").drop("z_score", "is_anomaly")
            write_part(
                valid.filter("is_anomaly IS NOT NULL"), f"{folder}/labels", batch_name
            )
            write_part(unmatched, f"{folder}/without_baseline", batch_name)
            write_part(parsing.rejected(batch), f"{folder}/rejected", batch_name)

    def read_labels() -> DataFrame:
        return read_parts(lines.sparkSession, f"{folder}/labels", _LABELS_SCHEMA)

    return StreamJob(
        parsing.check_transactions(lines), folder, process_batch, read_labels
    )


def count_anomalies(
    lines: DataFrame,
    baseline: DataFrame,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Maintain each region's scored line count, anomaly count and latest anomaly timestamp."""
    table = StoredTable(lines.sparkSession, f"{folder}/counts", _COUNTS_SCHEMA)
    baseline_snapshot = create_snapshot(baseline)

    def aggregate_by_region(partials: DataFrame) -> DataFrame:
        last_anomaly_at = expr("max(last_anomaly_at) AS last_anomaly_at")
        return partials.groupBy("region").agg(*_count_sum_exprs(), last_anomaly_at)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        labels = _with_counts(label(batch, baseline_snapshot, threshold=threshold))
        last_anomaly_at = expr("if(is_anomaly, received_at, NULL) AS last_anomaly_at")
        table.fold(
            batch_name,
            labels.select("region", "n_scored", "anomaly_count", last_anomaly_at),
            aggregate_by_region,
        )

    return StreamJob(
        parsing.parse_transactions(lines), folder, process_batch, table.read
    )


def running_baseline(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain a cumulative baseline per region and month.

    The moments are kept in Spark's streaming state, with one state store per shuffle partition.
    """
    monthly_moments = aggregate_moments(parsing.parse_transactions(lines))
    baseline = with_statistics(monthly_moments, "n_lines").drop("moments")
    table = StoredTable(
        lines.sparkSession, f"{folder}/baseline", baseline.schema.toDDL()
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, list(BASELINE_KEYS), "anti").unionByName(updates)

    def process_batch(updates: DataFrame, batch_name: str) -> None:
        # Spark commits its state when the batch is evaluated, so materialize it exactly once,
        # even if the table has already committed this batch.
        table.merge(batch_name, checkpoint(updates), upsert)

    return StreamJob(baseline, folder, process_batch, table.read)


def detect_anomaly_bursts(
    lines: DataFrame,
    baseline: DataFrame,
    folder: str,
    *,
    days: int = 7,
    min_anomalies: int = 3,
    min_rate: float = 0.1,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Maintain anomaly alerts per region over sliding windows of ``days`` days of arrival time.

    An alert is raised when a window reaches both ``min_anomalies`` and ``min_rate``. It is
    retracted if late-arriving normal lines bring the rate back below ``min_rate``.
    """
    spark = lines.sparkSession
    keys = ["window_start", "region"]
    baseline_snapshot = create_snapshot(baseline)
    alert_condition = (
        f"anomaly_count >= {min_anomalies} AND anomaly_count / n_scored >= {min_rate}D"
    )

    def aggregate_by_window(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys).agg(*_count_sum_exprs())

    windows = KeyedTable(
        spark, f"{folder}/windows", _WINDOWS_SCHEMA, keys, aggregate_by_window
    )
    alerts = StoredTable(spark, f"{folder}/alerts", _WINDOWS_SCHEMA)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        labels = _with_counts(label(batch, baseline_snapshot, threshold=threshold))
        daily_counts = labels.groupBy("region", window("received_at", "1 day")).agg(
            *_count_sum_exprs()
        )
        windowed = daily_counts.withColumn(
            "span", window("window.start", f"{days} days", "1 day")
        )
        updates = checkpoint(
            windowed.withColumn("window_start", expr("date(span.start)"))
        )
        windows.add(batch_name, updates)
        active_alerts = windows.look_up(updates.select(keys)).filter(alert_condition)
        alerts.rewrite(
            batch_name,
            lambda existing: existing.join(updates, keys, "anti").unionByName(
                active_alerts
            ),
        )

    return StreamJob(
        parsing.parse_transactions(lines), folder, process_batch, alerts.read
    )


def feed_quality(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain reject counts per arrival date and append rejected lines to ``quarantine``."""
    counters = ["n_lines", *_REJECT_COUNTERS]
    schema = (
        f"received_on date, {' bigint, '.join(counters)} bigint, reject_rate double"
    )
    table = StoredTable(lines.sparkSession, f"{folder}/daily", schema)

    def aggregate_by_day(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy("received_on").agg(
            *(F.sum(name).alias(name) for name in counters)
        )
        rate = f"({' + '.join(_REJECT_COUNTERS)}) / n_lines"
        return totals.withColumn("reject_rate", expr(rate))

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        increments = batch.selectExpr(
            "date(received_at) AS received_on",
            "1L AS n_lines",
            *(
                f"bigint(reason <=> '{reason}') AS {counter}"
                for counter, reason in _REJECT_COUNTERS.items()
            ),
        )
        with cached(batch):
            write_part(parsing.rejected(batch), f"{folder}/quarantine", batch_name)
            table.fold(batch_name, increments, aggregate_by_day)

    validated = parsing.check_transactions(lines).drop("region", "year_month", "amount")
    return StreamJob(validated, folder, process_batch, table.read)


def _with_counts(labels: DataFrame) -> DataFrame:
    return labels.selectExpr(
        "*", "1L AS n_scored", "bigint(is_anomaly) AS anomaly_count"
    )


def _count_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_scored", "anomaly_count")]

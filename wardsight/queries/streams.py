"""Streaming jobs that process all available files of a table and then stop.

Pass the ``folder`` of an earlier run to resume from its checkpoint and read only new files.
``batch_files`` sets the maximum number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.detection import compute_baseline
from wardsight.queries import sql
from wardsight.queries.quality import load_stored_baseline, parse_transaction_lines
from wardsight.session import create_isolated_session
from wardsight.sources.tables import MAX_FILES_PER_TRIGGER, read_table, stream_table
from wardsight.streaming import admissions, bills, lines
from wardsight.workspace import new_checkpoint_path


def stream_label_incoming(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Label incoming lines against the historical baseline and write each label exactly once."""
    folder = folder or new_checkpoint_path(spark, "labelling")
    stream_df = stream_table(spark, data_dir, "incoming_lines", batch_files)
    baseline = compute_baseline(parse_transaction_lines(spark, data_dir))
    return lines.label_lines(stream_df, baseline, folder).catch_up()


INCOMING_LABELS_SQL = f"""
SELECT line_no, region, year_month, amount, z_score, is_anomaly
FROM {sql.labelled_rows(sql.valid_lines("incoming_lines"), sql.HISTORY_BASELINE)}
"""


def stream_anomaly_counts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain a running anomaly count per region, scoring against the manual baseline."""
    folder = folder or new_checkpoint_path(spark, "counting")
    stream_df = stream_table(spark, data_dir, "incoming_lines", batch_files)
    baseline = load_stored_baseline(spark, data_dir)
    return lines.count_anomalies(stream_df, baseline, folder).catch_up()


LIVE_COUNTS_SQL = f"""
SELECT region, count(*) AS n_scored, count(*) FILTER (is_anomaly) AS anomaly_count,
       max(received_at) FILTER (is_anomaly) AS last_anomaly_at
FROM {sql.labelled_rows(sql.valid_lines("incoming_lines"), sql.STORED_BASELINE)} GROUP BY ALL
"""


def stream_running_baseline(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
    state_partitions: int = 4,
) -> DataFrame:
    """Maintain a running monthly baseline over the incoming lines."""
    folder = folder or new_checkpoint_path(spark, "running-baseline")
    # Few partitions suffice: the state has one row per region-month, fed by partial aggregates.
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    stream_df = stream_table(session, data_dir, "incoming_lines", batch_files)
    return lines.running_baseline(stream_df, folder).catch_up()


RUNNING_BASELINE_SQL = f"""
SELECT region, year_month, n AS n_lines, mean, stddev
FROM {sql.baseline(sql.valid_lines("incoming_lines"))}
"""


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Count rejected lines by day and reason, and quarantine them."""
    folder = folder or new_checkpoint_path(spark, "feed-quality")
    stream_df = stream_table(spark, data_dir, "incoming_lines", batch_files)
    return lines.feed_quality(stream_df, folder).catch_up()


FEED_QUALITY_SQL = f"""
SELECT received_at::DATE AS received_on, count(*) AS n_lines,
       count(*) FILTER (reason = 'MALFORMED_LINE') AS n_malformed,
       count(*) FILTER (reason = 'INVALID_FIELDS') AS n_invalid_fields,
       count(*) FILTER (reason = 'INVALID_BILLING_AMOUNT') AS n_invalid_amount,
       count(reason) / count(*) AS reject_rate
FROM {sql.checked_lines("incoming_lines")} GROUP BY ALL
"""


def stream_anomaly_bursts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Alert on seven-day sliding windows in which a region's anomaly rate is at least 10%."""
    folder = folder or new_checkpoint_path(spark, "bursts")
    stream_df = stream_table(spark, data_dir, "incoming_lines", batch_files)
    baseline = load_stored_baseline(spark, data_dir)
    return lines.detect_anomaly_bursts(stream_df, baseline, folder).catch_up()


ANOMALY_BURSTS_SQL = f"""
SELECT region, received_at::DATE - back::INT AS window_start, count(*) AS n_scored,
       count(*) FILTER (is_anomaly) AS anomaly_count
FROM (SELECT *, unnest(range(7)) AS back
      FROM {sql.labelled_rows(sql.valid_lines("incoming_lines"), sql.STORED_BASELINE)})
GROUP BY ALL HAVING anomaly_count >= 3 AND 10 * anomaly_count >= n_scored
"""


def stream_enrich_admissions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Enrich incoming admissions with their region from the registry; list unmatched hospitals."""
    folder = folder or new_checkpoint_path(spark, "enriching")
    stream_df = stream_table(spark, data_dir, "admissions", batch_files)
    registry = read_table(spark, data_dir, "hospital_registry")
    return admissions.enrich_admissions(stream_df, registry, folder).catch_up()


UNMATCHED_HOSPITALS_SQL = f"""
SELECT hospital_cleaned, sum(n_rows)::BIGINT AS n_rows, min(hospital) AS example_spelling
FROM {sql.HOSPITAL_NAME_VARIANTS}
WHERE hospital IS NOT NULL AND hospital_cleaned NOT IN (SELECT hospital FROM hospital_registry)
GROUP BY ALL
"""


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Deduplicate redelivered bills, keeping the latest row for each bill."""
    folder = folder or new_checkpoint_path(spark, "current-bills")
    stream_df = stream_table(spark, data_dir, "billings", batch_files)
    return bills.deduplicate_bills(stream_df, folder).catch_up()


CURRENT_BILLS_SQL = """
SELECT bill_id, row_id, if(isfinite(amount), amount, NULL) AS amount,
       count(*) OVER bill AS n_deliveries, min(received_at) OVER bill AS first_received_at
FROM billings WHERE bill_id IS NOT NULL WINDOW bill AS (PARTITION BY bill_id)
QUALIFY row_number() OVER (bill ORDER BY received_at DESC, row_id DESC) = 1
"""


def stream_online_labels(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Label incoming bills against their region-month baseline as of the previous day."""
    folder = folder or new_checkpoint_path(spark, "online-labels")
    stream_df = stream_table(spark, data_dir, "billings", batch_files)
    labels = bills.label_online(stream_df, folder).catch_up()
    return labels.select("row_id", "n_earlier", "z_score", "is_anomaly")


_RECEIVED_EARLIER = (
    "peer.month_no = own.month_no AND peer.received_at < own.received_at::DATE"
)

ONLINE_LABELS_SQL = f"""
SELECT row_id, n AS n_earlier, {sql.LABEL} FROM {sql.with_peer_statistics(_RECEIVED_EARLIER, at_least=5)}
"""


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Finalize each month's baseline 30 days after month end and store late bills separately."""
    folder = folder or new_checkpoint_path(spark, "month-close")
    stream_df = stream_table(spark, data_dir, "billings", batch_files)
    return bills.close_months(stream_df, folder).catch_up()


CLOSED_MONTHS_SQL = f"""
WITH on_time AS (
    SELECT region, year_month, date_trunc('month', admission_date) + INTERVAL 1 MONTH AS next_month,
           if(received_at < next_month + INTERVAL 30 DAY, amount, NULL) AS amount
    FROM {sql.USABLE_BILLS}
)
SELECT region, year_month, count(amount) AS n_on_time, count(*) - count(amount) AS n_late,
       {sql.STATISTICS}
FROM on_time GROUP BY ALL
"""


def stream_merge_corrections(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Merge incoming corrections into the bills and update their monthly baseline."""
    folder = folder or new_checkpoint_path(spark, "ledger")
    stream_df = stream_table(spark, data_dir, "billing_corrections", batch_files)
    billings = read_table(spark, data_dir, "billings")
    return bills.merge_corrections(stream_df, billings, folder).catch_up()


CORRECTED_BASELINE_SQL = f"""
SELECT region, year_month, n AS n_bills, mean, stddev
FROM {sql.baseline(sql.usable(sql.CORRECTED_BILLS))}
"""

"""Incremental updates to stored baselines, bills and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardsight.operators.bills import get_latest_deliveries
from wardsight.plans.ledger import BillLedger
from wardsight.plans.publishing import publish_overridden_baseline
from wardsight.plans.relabelling import LabelTable, relabel_corrected, restate_months
from wardsight.plans.running_baseline import RunningBaseline
from wardsight.queries import sql
from wardsight.sources.tables import read_table, table_path
from wardsight.workspace import checkpoint, new_checkpoint_path

FIRST_PUBLICATION = "2024-07-01 00:00:00"


def merge_baseline_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical baseline, then merge in incoming lines without rereading the history."""
    baseline = RunningBaseline(spark, new_checkpoint_path(spark, "running-baseline"))
    baseline.add("history", read_table(spark, data_dir, "history_lines"))
    baseline.add("incoming", read_table(spark, data_dir, "incoming_lines"))
    return baseline.table.read().drop("moments")


MERGED_BASELINE_SQL = f"""
WITH lines AS (
    SELECT line, false AS added FROM history_lines UNION ALL SELECT line, true FROM incoming_lines
)
SELECT region, year_month, count(*) AS n_lines, count(*) FILTER (added) AS n_added,
       {sql.STATISTICS},
       CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM {sql.valid_lines("lines")} GROUP BY region, year_month
"""


def upsert_baseline_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual overrides into the historical baseline, store it, and report mean shifts."""
    history_path = table_path(data_dir, "history_lines")
    overrides_path = table_path(data_dir, "baseline_lines")
    return publish_overridden_baseline(
        spark, history_path, overrides_path, new_checkpoint_path(spark, "baseline")
    )


OVERRIDDEN_BASELINE_SQL = f"""
SELECT region, year_month, coalesce(o.mean, c.mean) AS mean, coalesce(o.stddev, c.stddev) AS stddev,
       CASE WHEN o.mean IS NULL THEN 'computed' WHEN c.mean IS NULL THEN 'added'
            ELSE 'replaced' END AS origin,
       (o.mean - c.mean) / nullif(c.stddev, 0) AS mean_shift
FROM {sql.HISTORY_BASELINE} AS c
FULL JOIN (FROM {sql.STORED_BASELINE} WHERE isfinite(mean) AND isfinite(stddev)) AS o
USING (region, year_month)
"""


def merge_billing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest delivery of each bill, then apply corrections as upserts and deletes."""
    ledger = BillLedger(spark, new_checkpoint_path(spark, "ledger"))
    ledger.initialize(read_table(spark, data_dir, "billings"))
    ledger.correct("corrections", read_table(spark, data_dir, "billing_corrections"))
    return ledger.current()


CORRECTED_BILLS_SQL = f"""
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM {sql.CORRECTED_BILLS}
"""


def relabel_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrections to stored labels and list the bills whose anomaly flag changed."""
    billings = read_table(spark, data_dir, "billings")
    label_table = LabelTable(
        spark, new_checkpoint_path(spark, "labels"), identity="bill_id"
    )
    label_table.publish(
        checkpoint(
            get_latest_deliveries(billings, "region", "admission_date", "amount")
        )
    )
    corrections = read_table(spark, data_dir, "billing_corrections")
    return relabel_corrected(label_table, "corrections", corrections)


CHANGED_FLAGS_SQL = f"""
SELECT bill_id, earlier.is_anomaly AS was_anomaly, later.is_anomaly,
       bill_id IN (SELECT bill_id FROM {sql.LATEST_CORRECTIONS}) AS corrected
FROM {sql.scored_bills(sql.LATEST_DELIVERIES)} AS earlier
FULL JOIN {sql.scored_bills(sql.CORRECTED_BILLS)} AS later USING (bill_id)
WHERE coalesce(earlier.is_anomaly, false) <> coalesce(later.is_anomaly, false)
"""


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labels as of mid-2024, add late-arriving bills, and report the restated months."""
    billings = read_table(spark, data_dir, "billings")
    before_cutoff = expr(f"received_at < TIMESTAMP_NTZ '{FIRST_PUBLICATION}'")
    label_table = LabelTable(
        spark, new_checkpoint_path(spark, "labels"), identity="row_id"
    )
    label_table.publish(billings.filter(before_cutoff))
    return restate_months(
        label_table, "since-publication", billings.filter(~before_cutoff)
    )


RESTATED_MONTHS_SQL = f"""
WITH early AS (FROM billings WHERE received_at < TIMESTAMP '{FIRST_PUBLICATION}')
SELECT a.region, a.year_month, count(b.row_id) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (b.is_anomaly) AS anomalies_before,
       count(*) FILTER (a.is_anomaly) AS anomalies_after,
       count(*) FILTER (a.is_anomaly <> b.is_anomaly) AS n_flipped
FROM {sql.SCORED_BILLS} AS a LEFT JOIN {sql.scored_bills("early")} AS b USING (row_id)
GROUP BY ALL HAVING rows_before BETWEEN 1 AND rows_after - 1
"""

"""Incremental updates to published labels for late-arriving bills and corrections.

Changing one bill shifts the baseline for its region and month, so that month's partition is
relabelled; other partitions are untouched. The table stores the amounts, so an update needs only
the table and the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardsight.operators.bills import (
    year_month_column,
    filter_usable_bills,
    filter_valid_corrections,
)
from wardsight.operators.detection import (
    BASELINE_KEYS,
    DEFAULT_THRESHOLD,
    compute_baseline,
    label,
)
from wardsight.operators.joins import broadcast_if_small
from wardsight.plans.ledger import BillLedger
from wardsight.sources.stored_table import StoredTable
from wardsight.sources.writers import part_path, write_part
from wardsight.workspace import checkpoint


class LabelTable:
    """Labels partitioned by month, with ``identity`` naming the primary key column.

    ``was_anomaly`` holds a row's flag from before the last update to its partition, and is null
    for rows written by that update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        schema = f"""{identity} bigint, region string, amount double, z_score double,
                     is_anomaly boolean, was_anomaly boolean, year_month string"""
        self.table = StoredTable(spark, path, schema, "year_month")
        self.identity = identity
        self.threshold = threshold

    def publish(self, billings: DataFrame) -> None:
        """Write the initial labels. No-op if already published."""
        self.table.rewrite("initial", lambda _: self._labelled(self._entries(billings)))

    def append(self, change_id: str, billings: DataFrame) -> DataFrame:
        """Idempotently append rows, whose keys must be new, and return the relabelled partitions."""
        if self.table.needs(change_id):
            new_rows = self._entries(billings)
            self._relabel(
                change_id, _collect_distinct_months(new_rows), lambda df: df, new_rows
            )
        return self.table.after(change_id).read(self.table.touched_by(change_id))

    def replace(self, change_id: str, billings: DataFrame) -> DataFrame:
        """Idempotently upsert rows by key and return the relabelled partitions.

        An unusable row only deletes the existing row with the same key.
        """
        if self.table.needs(change_id):
            keys = broadcast_if_small(billings.select(self.identity))
            replaced_rows = self.table.read().join(keys, self.identity, "semi")
            write_part(replaced_rows, f"{self.table.path}/replaced", change_id)
            new_rows = self._entries(billings)
            months = _collect_distinct_months(
                new_rows.union(self.replaced_by(change_id).select(new_rows.columns))
            )
            self._relabel(
                change_id,
                months,
                lambda df: df.join(keys, self.identity, "anti"),
                new_rows,
            )
        return self.table.after(change_id).read(self.table.touched_by(change_id))

    def replaced_by(self, change_id: str) -> DataFrame:
        """Return the labels that ``replace`` overwrote or deleted for ``change_id``."""
        path = part_path(f"{self.table.path}/replaced", change_id)
        return self.table.spark.read.schema(self.table.schema).parquet(path)

    def _relabel(
        self,
        change_id: str,
        months: list[str],
        filter_existing: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
    ) -> None:
        def merge_and_relabel(existing_rows: DataFrame) -> DataFrame:
            retained_rows = filter_existing(existing_rows).withColumn(
                "was_anomaly", col("is_anomaly")
            )
            return self._labelled(
                retained_rows.select(new_rows.columns).union(new_rows)
            )

        self.table.rewrite(change_id, merge_and_relabel, months)

    def _entries(self, billings: DataFrame) -> DataFrame:
        null_was_anomaly = expr("boolean(NULL) AS was_anomaly")
        return filter_usable_bills(billings).select(
            self.identity, "region", year_month_column(), "amount", null_was_anomaly
        )

    def _labelled(self, bills: DataFrame) -> DataFrame:
        return label(bills, compute_baseline(bills), threshold=self.threshold)


def _collect_distinct_months(df: DataFrame) -> list[str]:
    return [row.year_month for row in df.select("year_month").distinct().collect()]


def restate_months(
    labels: LabelTable, batch_id: str, late_rows: DataFrame
) -> DataFrame:
    """Append late-arriving rows to published labels and summarize the restated region-months."""
    return (
        labels.append(f"late-{batch_id}", late_rows)
        .groupBy(*BASELINE_KEYS)
        .agg(
            expr("count(was_anomaly) AS rows_before"),
            expr("count(*) AS rows_after"),
            expr("count_if(was_anomaly) AS anomalies_before"),
            expr("count_if(is_anomaly) AS anomalies_after"),
            expr("count_if(was_anomaly <> is_anomaly) AS n_flipped"),
        )
        .filter("0 < rows_before AND rows_before < rows_after")
    )


def relabel_corrected(
    labels: LabelTable, batch_id: str, corrections: DataFrame
) -> DataFrame:
    """Apply corrections to labels keyed by ``bill_id`` and return the bills whose flag changed.

    A ledger stored with the labels tracks each bill's latest correction, so batches may arrive out
    of order. ``corrected`` is true for bills in the batch and false for bills whose flag changed
    only because their baseline shifted.
    """
    ledger = BillLedger(labels.table.spark, f"{labels.table.path}/corrections")
    ledger.correct(batch_id, corrections)
    bill_ids = filter_valid_corrections(corrections).select("bill_id").distinct()
    # The left join yields nulls for deleted bills, so they are treated as unusable and removed.
    latest_bills = checkpoint(
        bill_ids.join(ledger.left_by(batch_id, corrections), "bill_id", "left")
    )
    change_id = f"corrections-{batch_id}"
    relabelled = labels.replace(change_id, latest_bills)

    old_flags = labels.replaced_by(change_id).selectExpr(
        "bill_id", "is_anomaly AS was_anomaly"
    )
    new_flags = relabelled.filter("was_anomaly IS NULL").select("bill_id", "is_anomaly")
    corrected = old_flags.join(new_flags, "bill_id", "full").withColumn(
        "corrected", lit(True)
    )
    uncorrected = relabelled.filter("was_anomaly IS NOT NULL").withColumn(
        "corrected", lit(False)
    )
    all_flags = corrected.union(uncorrected.select(corrected.columns))
    return all_flags.filter("(was_anomaly IS TRUE) <> (is_anomaly IS TRUE)")

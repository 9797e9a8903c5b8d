"""A persistent table of current bills, with corrections applied as upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wardsight.functions.text import finite_or_null
from wardsight.operators.bills import (
    BILL_VALUES,
    filter_invalid_corrections,
    filter_valid_corrections,
)
from wardsight.sources.stored_table import KeyedTable
from wardsight.sources.writers import write_part

_SCHEMA = """bill_id bigint, hospital string, region string, admission_date date, amount double,
             is_deleted boolean, is_corrected boolean, dated timestamp_ntz, number bigint,
             was_delivered boolean"""
# Corrections take precedence over deliveries, then the latest date, then the highest number.
_VERSION_ORDER = ("is_corrected", "dated", "number")


class BillLedger:
    """Stores bills in ``<folder>/bills`` and invalid corrections in ``<folder>/invalid``.

    Each row records the correction that last updated it, and deleted bills are kept as tombstones.
    Duplicate and out-of-order corrections are therefore safe.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/bills", _SCHEMA, ["bill_id"], _get_latest_versions
        )
        self.invalid_folder = f"{folder}/invalid"

    def initialize(self, billings: DataFrame) -> None:
        """Load the latest delivery of each bill, unless the ledger is already initialized."""
        deliveries = _build_versions(
            billings.filter("bill_id IS NOT NULL"),
            is_deleted="false",
            is_corrected="false",
            dated="received_at",
            number="row_id",
        )
        self.table.add("initial", deliveries)

    def correct(self, batch_id: str, corrections: DataFrame) -> None:
        """Append a batch of corrections idempotently, without reading the stored bills."""
        if self.table.needs(_correction_change_id(batch_id)):
            write_part(
                filter_invalid_corrections(corrections), self.invalid_folder, batch_id
            )
            versions = _build_versions(
                filter_valid_corrections(corrections),
                is_deleted="change_type = 'delete'",
                is_corrected="true",
                dated="issued_at",
                number="correction_id",
            )
            self.table.add(_correction_change_id(batch_id), versions)

    def current(self) -> DataFrame:
        """Return the bills that have not been deleted, with their ``status``."""
        status = (
            "if(is_corrected, if(was_delivered, 'updated', 'inserted'), 'unchanged')"
        )
        bills = self.table.read().filter("NOT is_deleted")
        return bills.selectExpr("bill_id", *BILL_VALUES, f"{status} AS status")

    def found_by(self, batch_id: str, corrections: DataFrame) -> DataFrame:
        """Return the bills referenced by a committed batch, as they were before it was applied."""
        return _get_affected_bills(
            self.table.before(_correction_change_id(batch_id)), corrections
        )

    def left_by(self, batch_id: str, corrections: DataFrame) -> DataFrame:
        """Return the bills referenced by a committed batch, as they were after it was applied."""
        return _get_affected_bills(
            self.table.after(_correction_change_id(batch_id)), corrections
        )


def _get_affected_bills(table: KeyedTable, corrections: DataFrame) -> DataFrame:
    matched_bills = table.look_up(
        filter_valid_corrections(corrections).select("bill_id")
    )
    return matched_bills.filter("NOT is_deleted").select("bill_id", *BILL_VALUES)


def _correction_change_id(batch_id: str) -> str:
    return f"corrections-{batch_id}"


def _build_versions(df: DataFrame, **metadata_exprs: str) -> DataFrame:
    with_metadata = df.withColumns(
        {name: F.expr(expr) for name, expr in metadata_exprs.items()}
    )
    return with_metadata.withColumns(
        {"amount": finite_or_null(col("amount")), "was_delivered": ~col("is_corrected")}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct(*_VERSION_ORDER, "is_deleted", *BILL_VALUES)).alias("latest")
    merged = versions.groupBy("bill_id").agg(
        latest, F.expr("any(was_delivered) AS was_delivered")
    )
    return merged.select("bill_id", "was_delivered", "latest.*")

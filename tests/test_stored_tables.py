"""Test that stored tables apply each change exactly once, regardless of where a run fails."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.awkward import bill, make_enriched_line
from tests.support import (
    Stopped,
    assert_rows,
    make_df,
    count_parquet_rows,
    stopping_at_note,
)
from wardsight.operators.bills import score_bills, filter_usable_bills
from wardsight.plans.ledger import BillLedger
from wardsight.plans.publishing import publish_labels
from wardsight.plans.relabelling import LabelTable, relabel_corrected, restate_months
from wardsight.plans.running_baseline import RunningBaseline
from wardsight.sources.stored_table import KeyedTable, StoredTable
from wardsight.sources.tables import SCHEMAS, read_table, table_path

COUNTS_SCHEMA = "key string, n bigint, part int"
APRIL, JUNE = date(2023, 4, 1), date(2023, 6, 1)


def summed(parts):
    return parts.groupBy("key", "part").agg(F.sum("n").alias("n"))


def add(table, change_id, rows):
    updates_df = make_df(table.spark, rows, COUNTS_SCHEMA)
    if isinstance(table, KeyedTable):
        table.add(change_id, updates_df)
    else:
        affected_partitions = table.partition and sorted({part for _, _, part in rows})
        table.rewrite(
            change_id, lambda df: summed(df.union(updates_df)), affected_partitions
        )


@pytest.fixture(params=["whole", "partitioned", "keyed"])
def table(spark, tmp_path, request):
    if request.param == "keyed":
        return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key", "part"], summed)
    return StoredTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        None if request.param == "whole" else "part",
    )


def make_correction(correction_id, bill_id, change_type, amount=None, day=1):
    return (
        correction_id,
        bill_id,
        change_type,
        "H",
        "North",
        JUNE,
        amount,
        datetime(2024, 1, day),
    )


CORRECTION_BATCHES = {
    "newer": [
        make_correction(1, 1, "delete", day=9),
        make_correction(2, 2, "upsert", 20.0, day=9),
        make_correction(3, 3, "delete", day=9),
    ],
    "older": [make_correction(10 + i, i, "upsert", 5.0) for i in (1, 2, 3, 4)],
    "broken": [
        make_correction(20, None, "delete"),
        make_correction(21, 2, "hold", day=30),
    ],
}


@pytest.mark.parametrize(
    "note", ["versions/1.json", "applied/first.json", "versions/2.json"]
)
def test_retried_change_is_applied_exactly_once(table, note):
    def apply_changes():
        add(table, "first", [("a", 1, 0), ("b", 1, 1)])
        add(table, "second/with odd name", [("a", 10, 0), ("c", 10, 2)])

    with stopping_at_note(note), pytest.raises(Stopped):
        apply_changes()
    apply_changes()
    apply_changes()
    assert_rows(table.read(), [("a", 11, 0), ("b", 1, 1), ("c", 10, 2)])


def test_reads_are_snapshot_isolated(table):
    initial_rows = [("a", 1, 0), ("b", 1, 1)]
    add(table, "first", initial_rows)
    snapshot_df = table.read()
    with stopping_at_note("versions/2.json"), pytest.raises(Stopped):
        add(table, "second", [("a", 10, 0), ("b", 10, 1)])
    assert_rows(table.read(), initial_rows)

    add(table, "third", [("a", 100, 0)])
    assert_rows(table.read(), [("a", 101, 0), ("b", 1, 1)])
    add(table, "second", [("a", 10, 0), ("b", 10, 1)])
    assert_rows(table.read(), [("a", 111, 0), ("b", 11, 1)])
    assert_rows(snapshot_df, initial_rows)
    assert_rows(table.before("third").read(), initial_rows)


def test_compaction_bounds_layer_count_and_write_amplification(
    spark, tmp_path, either_limits
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key", "part"], summed)
    for i in range(12):
        add(table, str(i), [("every", 1, 0), *((str(i), 1, part) for part in range(9))])
    assert table.read().count() == 1 + 12 * 9
    assert_rows(
        table.look_up(make_df(spark, [("every",)], "key string")), [("every", 12, 0)]
    )
    assert 12 - len(table.superseded()) <= 7
    assert count_parquet_rows(tmp_path) <= 3 * 12 * 10


def test_revise_reduces_each_row_once_and_compacts_to_one_layer(
    spark, tmp_path, either_limits
):
    reducer_input_counts = []

    def reduce_max(parts):
        reducer_input_counts.append(parts.count())
        return parts.groupBy("key", "part").agg(F.max("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key", "part"], reduce_max)
    for key, size in {"a": 2, "b": 4, "c": 1}.items():
        updates_df = make_df(
            spark, [(key, 1, part) for part in range(size)], COUNTS_SCHEMA
        )
        table.add(key, updates_df, compact=False)
    keys_df = make_df(spark, [("b",)], "key string")
    for _ in range(2):
        table.revise("raise", keys_df, 4, lambda df: df.withColumn("n", col("n") + 1))
    assert_rows(table.read().groupBy("key").sum("n"), [("a", 2), ("b", 8), ("c", 1)])
    assert reducer_input_counts == [2, 7]


def test_sparse_corrections_write_only_changed_rows(spark, tmp_path):
    ledger = BillLedger(spark, str(tmp_path))
    template_df = make_df(spark, [bill(0, 1.0)], SCHEMAS["billings"])
    ledger.initialize(
        template_df.withColumn("bill_id", expr("explode(sequence(0L, 199999))"))
    )
    rows = [
        make_correction(i, i * 1999, "upsert" if i % 2 else "delete", 3.0)
        for i in range(100)
    ]
    ledger.correct("few", make_df(spark, rows, SCHEMAS["billing_corrections"]))
    assert count_parquet_rows(tmp_path) == 200_000 + 100
    totals_df = ledger.current().groupBy("status").agg(F.sum("amount"))
    assert_rows(totals_df, [("unchanged", 199_900.0), ("updated", 150.0)])


def test_rejects_path_traversal_in_partition_value(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, "key")
    with pytest.raises(ValueError, match="plain folder names"):
        table.rewrite("change", lambda df: df, ["x/../.."])


def test_running_baseline_ignores_replayed_batch(spark, tmp_path):
    def make_lines_df(*amounts):
        return make_df(
            spark,
            [(make_enriched_line("R", "2024-01", x),) for x in amounts],
            "line string",
        )

    baseline = RunningBaseline(spark, str(tmp_path))
    for batch_id, amounts in [
        ("old", [10, 10, 10]),
        ("new", [10, 60]),
        ("new", [10, 60]),
    ]:
        baseline.add(batch_id, make_lines_df(*amounts))
    expected = [("R", "2024-01", 5, 2, 20.0, 20.0, "updated")]
    assert_rows(baseline.table.read().drop("moments"), expected)


def test_older_correction_does_not_overwrite_newer_one(spark, tmp_path):
    ledger = BillLedger(spark, str(tmp_path))
    ledger.initialize(make_df(spark, [bill(1, 1.0), bill(2, 2.0)], SCHEMAS["billings"]))
    for batch_id in [*CORRECTION_BATCHES, "broken"]:
        ledger.correct(
            batch_id,
            make_df(
                spark, CORRECTION_BATCHES[batch_id], SCHEMAS["billing_corrections"]
            ),
        )

    current_df = ledger.current().select("bill_id", "amount", "status")
    assert_rows(current_df, [(2, 20.0, "updated"), (4, 5.0, "inserted")])
    rejects_df = spark.read.parquet(ledger.invalid_folder).select(
        "correction_id", "reason"
    )
    assert_rows(rejects_df, [(20, "MISSING_BILL_ID"), (21, "UNKNOWN_CHANGE_TYPE")])


@pytest.mark.parametrize("order", [("newer", "older"), ("older", "newer")])
def test_labels_match_ledger_regardless_of_batch_order(spark, tmp_path, order):
    bills = [bill(i, 10.0 * i, admission_date=JUNE) for i in (1, 2, 5, 6)]
    billings_df = make_df(spark, bills, SCHEMAS["billings"])
    ledger = BillLedger(spark, f"{tmp_path}/ledger")
    labels = LabelTable(spark, f"{tmp_path}/labels", "bill_id")
    ledger.initialize(billings_df)
    labels.publish(billings_df)
    for batch_id in order:
        corrections_df = make_df(
            spark, CORRECTION_BATCHES[batch_id], SCHEMAS["billing_corrections"]
        )
        ledger.correct(batch_id, corrections_df)
        relabel_corrected(labels, batch_id, corrections_df)

    columns = "bill_id", "amount", "z_score", "is_anomaly"
    recomputed = (
        score_bills(filter_usable_bills(ledger.current())).select(*columns).collect()
    )
    assert sorted(row[:2] for row in recomputed) == [
        (2, 20.0),
        (4, 5.0),
        (5, 50.0),
        (6, 60.0),
    ]
    assert_rows(labels.table.read().select(*columns), recomputed)


def test_late_rows_restate_only_affected_months(spark, tmp_path):
    labels = LabelTable(spark, str(tmp_path), "row_id")
    initial_bills = [bill(1, 10.0), bill(2, 10.0, admission_date=APRIL)]
    labels.publish(make_df(spark, initial_bills, SCHEMAS["billings"]))
    april_files = labels.table.read(["2023-04"]).inputFiles()

    late_df = make_df(
        spark, [bill(3, 30.0), bill(4, 5.0, admission_date=JUNE)], SCHEMAS["billings"]
    )
    for _ in range(2):
        assert_rows(
            restate_months(labels, "late", late_df),
            [("North", "2023-05", 1, 2, 1, 0, 1)],
        )
    stored_df = labels.table.read().select("row_id", "z_score", "is_anomaly")
    assert_rows(
        stored_df, [(1, -1.0, False), (2, 0.0, True), (3, 1.0, False), (4, 0.0, True)]
    )
    assert april_files == labels.table.read(["2023-04"]).inputFiles() != []


def test_removing_last_bill_of_month_deletes_its_labels(spark, tmp_path):
    labels = LabelTable(spark, str(tmp_path), "bill_id")
    bills = [bill(1, 10.0), bill(2, 30.0), bill(3, 7.0, admission_date=APRIL)]
    bills.append(bill(4, 1.0, region="Lone"))
    labels.publish(make_df(spark, bills, SCHEMAS["billings"]))
    rows = [make_correction(1, 2, "delete", 30.0), make_correction(2, 3, "upsert", 7.0)]
    rows.append(make_correction(3, 4, "delete"))

    corrections_df = make_df(spark, rows, SCHEMAS["billing_corrections"])
    for _ in range(2):
        changed_df = relabel_corrected(labels, "one", corrections_df)
        assert_rows(changed_df, [(1, False, True, False), (4, True, None, True)])
    stored_df = labels.table.read().select("bill_id", "year_month", "is_anomaly")
    assert_rows(stored_df, [(1, "2023-05", True), (3, "2023-06", True)])


def test_every_bill_is_published_intact_or_quarantined_with_reason(
    spark, tmp_path, awkward_dir
):
    billings_df = read_table(spark, awkward_dir, "billings")
    for _ in range(2):
        labels_df = publish_labels(
            spark, table_path(awkward_dir, "billings"), f"{tmp_path}/labels"
        )
    rejects_df = spark.read.parquet(f"{tmp_path}/labels_rejected")

    combined_df = labels_df.select(billings_df.columns).union(rejects_df.drop("reason"))
    assert_rows(combined_df, billings_df.collect())
    for row in rejects_df.collect():
        if not row.region:
            assert row.reason == "MISSING_REGION"
        elif row.admission_date is None:
            assert row.reason == "MISSING_ADMISSION_DATE"
        else:
            assert row.reason == "INVALID_BILLING_AMOUNT"

"""Streaming results match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    query_duckdb,
    make_df,
    count_parquet_rows,
    stopping_at_note,
)
from wardsight.queries import sql, streams
from wardsight.sources.tables import MAX_FILES_PER_TRIGGER, stream_table
from wardsight.streaming import bills, lines
from wardsight.streaming.job import StreamJob

INVALID_LINES_SQL = f"{sql.checked_lines('incoming_lines')} WHERE reason IS NOT NULL"
UNMATCHED_LINES_SQL = f"{sql.valid_lines('incoming_lines')} ANTI JOIN {sql.HISTORY_BASELINE} USING (region, year_month)"
LATE_ROWS_SQL = f"{sql.USABLE_BILLS} WHERE received_at >= last_day(admission_date) + 31"
INVALID_CORRECTIONS_SQL = """billing_corrections
    WHERE bill_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')"""

# Maps each query to its source table, reference SQL and the expected rows of each side output.
STREAM_CASES = {
    streams.stream_label_incoming: (
        "incoming_lines",
        streams.INCOMING_LABELS_SQL,
        {"rejected": INVALID_LINES_SQL, "without_baseline": UNMATCHED_LINES_SQL},
    ),
    streams.stream_anomaly_counts: ("incoming_lines", streams.LIVE_COUNTS_SQL, {}),
    streams.stream_running_baseline: (
        "incoming_lines",
        streams.RUNNING_BASELINE_SQL,
        {},
    ),
    streams.stream_anomaly_bursts: ("incoming_lines", streams.ANOMALY_BURSTS_SQL, {}),
    streams.stream_feed_quality: (
        "incoming_lines",
        streams.FEED_QUALITY_SQL,
        {"quarantine": INVALID_LINES_SQL},
    ),
    streams.stream_enrich_admissions: (
        "admissions",
        streams.UNMATCHED_HOSPITALS_SQL,
        {"enriched": "admissions"},
    ),
    streams.stream_drop_resends: (
        "billings",
        streams.CURRENT_BILLS_SQL,
        {"unidentified": "billings WHERE bill_id IS NULL"},
    ),
    streams.stream_online_labels: ("billings", streams.ONLINE_LABELS_SQL, {}),
    streams.stream_month_close: (
        "billings",
        streams.CLOSED_MONTHS_SQL,
        {"late": LATE_ROWS_SQL},
    ),
    streams.stream_merge_corrections: (
        "billing_corrections",
        streams.CORRECTED_BASELINE_SQL,
        {"invalid": INVALID_CORRECTIONS_SQL},
    ),
}


def fail_before_commit():
    """Make a job fail after writing its next micro-batch but before Spark commits it."""
    original_start = StreamJob.start

    def start_with_failure(job, **trigger):
        def write_then_fail(batch_df, batch_name):
            job.store(batch_df, batch_name)
            raise InterruptedError("stopped by the test")

        return original_start(replace(job, store=write_then_fail), **trigger)

    return patch.object(StreamJob, "start", start_with_failure)


@pytest.mark.parametrize("query", STREAM_CASES)
def test_stream_resumes_without_lost_or_duplicate_rows(spark, tmp_path, query):
    source_table, expected_sql, side_outputs = STREAM_CASES[query]
    tables = dict(awkward.tables())
    rows = tables.pop(source_table)
    data_dir = awkward.write_tables(tmp_path / "data", tables)
    run_stream = partial(query, spark, data_dir, f"{tmp_path}/job")

    awkward.append_table_file(tmp_path / "data", source_table, rows[1::2])
    run_stream()
    awkward.append_table_file(tmp_path / "data", source_table, rows[0::4])
    with fail_before_commit(), pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        run_stream()
    awkward.append_table_file(tmp_path / "data", source_table, rows[2::4])

    assert_matches_sql(run_stream(), expected_sql, data_dir)
    for name, relation in side_outputs.items():
        assert spark.read.parquet(f"{tmp_path}/job/{name}").count() == len(
            query_duckdb(data_dir, relation)
        )


@pytest.mark.parametrize(
    ("query", "between"),
    [
        (streams.stream_online_labels, "labels/versions/2.json"),
        (streams.stream_merge_corrections, "sums/versions/2.json"),
        (streams.stream_merge_corrections, "baseline/versions/3.json"),
        (streams.stream_anomaly_bursts, "alerts/versions/2.json"),
    ],
)
def test_stream_recovers_from_failure_between_table_commits(
    spark, tmp_path, awkward_dir, query, between
):
    run_stream = partial(query, spark, awkward_dir, str(tmp_path), batch_files=2)
    with stopping_at_note(between), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    assert_matches_sql(run_stream(), STREAM_CASES[query][1], awkward_dir)


def test_backlog_runs_in_multiple_batches_without_changing_session_conf(
    spark, tmp_path
):
    backlog = {"incoming_lines": awkward.tables()["incoming_lines"]}
    data_dir = awkward.write_tables(
        tmp_path / "data", backlog, files=2 * MAX_FILES_PER_TRIGGER + 1
    )
    with patch.object(spark.conf, "set", side_effect=AssertionError):
        baseline_df = streams.stream_running_baseline(
            spark, data_dir, f"{tmp_path}/job"
        )
    assert_matches_sql(baseline_df, streams.RUNNING_BASELINE_SQL, data_dir)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]"))) == 4


def test_deleting_large_amounts_preserves_baseline_precision(spark, tmp_path):
    amounts = [1e200, 1e15, 100.01, 100.01, 100.01]
    deletes = [
        (i, i, "delete", None, None, None, None, datetime(2024, 1, 1)) for i in (0, 1)
    ]
    billings = list(map(awkward.bill, range(5), amounts))
    tables = {"billings": billings, "billing_corrections": deletes}
    data_dir = awkward.write_tables(tmp_path, tables, files=2)
    baseline_df = streams.stream_merge_corrections(spark, data_dir, batch_files=1)
    assert baseline_df.collect() == [("North", "2023-05", 3, 100.01, 0.0)]


def test_late_normal_lines_retract_alert(spark, tmp_path):
    def append_lines(amounts):
        noon = datetime(2024, 1, 9, 12)
        rows = [
            (0, awkward.make_enriched_line("R", "2024-01", amount), noon)
            for amount in amounts
        ]
        awkward.append_table_file(tmp_path, "incoming_lines", rows)

    append_lines([9, 9, 9])
    schema = "region string, year_month string, mean double, stddev double"
    baseline_df = make_df(spark, [("R", "2024-01", 0.0, 1.0)], schema)
    stream_df = stream_table(spark, str(tmp_path), "incoming_lines")
    job = lines.detect_anomaly_bursts(stream_df, baseline_df, f"{tmp_path}/job")
    assert_rows(
        job.catch_up(), [("R", date(2024, 1, day), 3, 3) for day in range(3, 10)]
    )
    append_lines([0] * 28)
    assert_rows(job.catch_up(), [])


def test_late_bill_does_not_rewrite_earlier_online_labels(spark, tmp_path):
    def append_bills(*daily_amounts):
        rows = [
            awkward.bill(d, x, received_at=datetime(2023, 6, d))
            for d, x in daily_amounts
        ]
        awkward.append_table_file(tmp_path, "billings", rows)

    append_bills((1, 10.0), (3, 40.0))
    stream_df = stream_table(spark, str(tmp_path), "billings")
    job = bills.label_online(stream_df, f"{tmp_path}/job", min_earlier=2)
    job.catch_up()

    append_bills((2, 30.0))
    labels_df = job.catch_up().select("row_id", "n_earlier", "z_score", "is_anomaly")
    assert_rows(labels_df, [(1, 0, None, None), (2, 1, None, None), (3, 2, 2.0, True)])
    assert count_parquet_rows(tmp_path / "job" / "labels") == 2 + 2


def append_daily_files(folder, *days):
    """Append one file of six bills for each given day of June."""
    for day in days:
        received_at = datetime(2023, 6, day)
        rows = [
            awkward.bill(10 * day + i, float(day * i), received_at=received_at)
            for i in range(6)
        ]
        awkward.append_table_file(folder, "billings", rows)


def test_reverse_order_backlog_is_relabelled_only_once(spark, tmp_path):
    append_daily_files(tmp_path / "data", 4, 3, 2, 1)
    labels_df = streams.stream_online_labels(
        spark, f"{tmp_path}/data", f"{tmp_path}/job", 1
    )
    assert_matches_sql(labels_df, streams.ONLINE_LABELS_SQL, f"{tmp_path}/data")
    assert count_parquet_rows(tmp_path / "job" / "labels") == 2 * 24


@pytest.mark.parametrize("days", [(1, 2), (2, 1)])
def test_duplicate_and_null_ids_get_one_label_per_day(spark, tmp_path, days):
    bills_by_day = {
        1: [(1, 10.0), (1, 10.0), (2, 30.0), (None, 30.0)],
        2: [(3, 40.0), (3, 40.0)],
    }
    for day in days:
        received_at = datetime(2023, 6, day)
        rows = [
            (i, *awkward.bill(0, x, received_at=received_at)[1:])
            for i, x in bills_by_day[day]
        ]
        awkward.append_table_file(tmp_path, "billings", rows)
    stream_df = stream_table(spark, str(tmp_path), "billings", batch_files=1)
    labels_df = bills.label_online(
        stream_df, f"{tmp_path}/job", min_earlier=2
    ).catch_up()
    expected = [(1, 0, None), (2, 0, None), (None, 0, None), (3, 4, 2.0)]
    assert_rows(labels_df.select("row_id", "n_earlier", "z_score"), expected)


@pytest.mark.parametrize(
    "note", ["labels/versions/3.json", "unsettled/versions/3.json"]
)
def test_failure_during_relabelling_loses_no_updates(spark, tmp_path, note):
    data_dir = tmp_path / "data"
    run_stream = partial(
        streams.stream_online_labels, spark, str(data_dir), f"{tmp_path}/job", 1
    )
    append_daily_files(data_dir, 3, 1)
    with stopping_at_note(note), pytest.raises(Stopped):
        run_stream()
    append_daily_files(data_dir, 4 if note.startswith("labels") else 2)
    assert_matches_sql(run_stream(), streams.ONLINE_LABELS_SQL, str(data_dir))


def test_running_job_updates_labels_after_each_batch(spark, tmp_path):
    append_daily_files(tmp_path / "data", 2, 1)
    stream_df = stream_table(spark, f"{tmp_path}/data", "billings", batch_files=1)
    job = bills.label_online(stream_df, f"{tmp_path}/job")
    streaming_query = job.start()
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    labels_df = job.result().select("row_id", "n_earlier", "z_score", "is_anomaly")
    assert_matches_sql(labels_df, streams.ONLINE_LABELS_SQL, f"{tmp_path}/data")


@pytest.mark.parametrize(
    "query", [streams.stream_online_labels, streams.stream_drop_resends]
)
def test_new_bill_writes_one_row_to_each_table(spark, tmp_path, query):
    data_dir = awkward.write_tables(
        tmp_path / "data", {"billings": awkward.tables()["billings"]}
    )
    query(spark, data_dir, f"{tmp_path}/job")
    counts_before = {
        table: count_parquet_rows(table) for table in tmp_path.glob("job/*/data")
    }
    new_bill = awkward.bill(10**6, 5.0, received_at=datetime(2030, 1, 1))
    awkward.append_table_file(tmp_path / "data", "billings", [new_bill])
    assert_matches_sql(
        query(spark, data_dir, f"{tmp_path}/job"), STREAM_CASES[query][1], data_dir
    )
    assert {
        count_parquet_rows(table) - count for table, count in counts_before.items()
    } == {1}


def test_running_job_closes_month_exactly_when_grace_period_ends(spark, tmp_path):
    march_end = date(2024, 3, 31)
    cutoff = datetime(2024, 5, 1)
    before_cutoff = datetime(2024, 4, 30, 23, 59, 59)
    rows = [
        awkward.bill(1, 10.0, admission_date=march_end, received_at=before_cutoff),
        awkward.bill(2, 99.0, admission_date=march_end, received_at=cutoff),
        awkward.bill(
            3, 99.0, admission_date=march_end, received_at=cutoff, region="Slow"
        ),
    ]
    awkward.append_table_file(tmp_path, "billings", rows)
    job = bills.close_months(
        stream_table(spark, str(tmp_path), "billings"), f"{tmp_path}/job"
    )
    streaming_query = job.start()
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    expected = [
        ("North", "2024-03", 1, 1, 10.0, 0.0),
        ("Slow", "2024-03", 0, 1, None, None),
    ]
    assert_rows(job.result(), expected)

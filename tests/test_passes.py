"""Check how often jobs scan and shuffle their largest input by inspecting executed plans."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tests import awkward
from tests.support import assert_matches_sql, configured
from tests.test_streaming import append_daily_files
from wardsight.operators import robust
from wardsight.queries import anomalies, detectors, enrichment, streams
from wardsight.session import MAX_BROADCAST_BYTES


def get_executed_plans(spark, query, folder):
    """Run and collect the query, returning the physical plan of every action triggered."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return [recent.apply(i) for i in range(recent.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    query(spark, folder).collect()
    return [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    ]


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (detectors.huber_baseline, 2),
        (detectors.median_deviation_labels, 3),
        (anomalies.detector_agreement, 4),
    ],
)
def test_robust_statistics_take_two_passes(spark, sample_dir, query, scans):
    assert (
        "".join(get_executed_plans(spark, query, sample_dir)).count("billings.parquet")
        == scans
    )


def test_second_pass_returns_small_fraction_of_amounts(spark):
    bills_df = spark.range(200_000).selectExpr(
        "'R' AS region", "DATE '2024-01-01' AS month", "exp(8 + randn(1)) AS amount"
    )
    assert robust._compress_amounts(bills_df, [0.5], reach=2.0).count() < 0.04 * 200_000


def test_double_billing_sorts_only_candidates(spark, sample_dir):
    plans = get_executed_plans(spark, detectors.double_billing_suspects, sample_dir)
    shuffle_plans = [
        p for p in plans if re.search(r"rangepartitioning|partitioning\(bill_id", p)
    ]
    assert len(shuffle_plans) == 2 and all(
        "BroadcastHashJoin LeftSemi" in p for p in shuffle_plans
    )


def test_streaming_enrichment_does_not_broadcast_hospital_names(
    spark, tmp_path, awkward_dir
):
    def run_stream(spark, folder):
        return streams.stream_enrich_admissions(
            spark, folder, str(tmp_path), batch_files=2
        )

    plans = "".join(get_executed_plans(spark, run_stream, awkward_dir))
    assert not re.search(r"BroadcastExchange\nInput .*region#", plans)
    assert re.search(r"\) Exchange\nInput .*region#", plans)
    assert_matches_sql(
        run_stream(spark, awkward_dir), streams.UNMATCHED_HOSPITALS_SQL, awkward_dir
    )


def test_backlog_shuffles_labels_only_in_first_batch_and_at_end(spark, tmp_path):
    append_daily_files(tmp_path / "data", 3, 2, 1)
    run_stream = partial(
        streams.stream_online_labels, folder=f"{tmp_path}/job", batch_files=1
    )
    plans = get_executed_plans(spark, run_stream, f"{tmp_path}/data")
    assert (
        sum(bool(re.search(r"\) Exchange\nInput .*row_id#", plan)) for plan in plans)
        == 2
    )


def test_region_join_does_not_shuffle_admissions(spark, tmp_path):
    # Generate enough synthetic hospital names to exceed the broadcast threshold.
    record = awkward.tables()["admissions"][0]
    records = [(*record[:7], f"oak {i}", *record[8:]) for i in range(20_000)]
    tables = {"admissions": records, "region_weights": awkward.REGION_WEIGHTS}
    data_dir = awkward.write_tables(tmp_path, tables)
    with configured(spark, {MAX_BROADCAST_BYTES: str(2**20)}):
        plans = "".join(
            get_executed_plans(spark, enrichment.admissions_to_anomaly_counts, data_dir)
        )
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput .*", plans))
    assert "hospital#" in shuffle_inputs and "billing_amount#" not in shuffle_inputs


def test_admissions_job_does_not_reread_csv_or_serialize_valid_rows(spark, sample_dir):
    plans = "".join(
        get_executed_plans(spark, enrichment.admissions_to_anomaly_counts, sample_dir)
    )
    assert not re.search(r"Location:.*/enriched", plans)
    assert plans.count("to_csv") == plans.count("THEN to_csv") > 0

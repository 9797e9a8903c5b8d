"""Tests that results remain correct when executor state is lost during a job.

The failures are timing-dependent, so these tests are opt-in: ``pytest -m chaos``.
"""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, query_duckdb
from tests.test_queries import REFERENCE_SQL
from wardsight.plans.detect import detect
from wardsight.queries import detectors, enrichment, maintenance, quality, streams
from wardsight.sources.tables import table_path

pytestmark = pytest.mark.chaos


@pytest.mark.parametrize(
    "query",
    [
        detectors.amount_percentile_ranks,
        detectors.double_billing_suspects,
        enrichment.hospital_name_clusters,
        maintenance.merge_billing_corrections,
        maintenance.restate_late_months,
        streams.stream_month_close,
    ],
)
def test_results_match_reference_sql_after_executor_loss(
    spark, awkward_dir, tight_limits, losing_executors, query
):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


def test_executor_loss_does_not_double_count_lines(
    spark, tmp_path, awkward_dir, tight_limits, losing_executors
):
    history_path, incoming_path = (
        table_path(awkward_dir, f"{prefix}_lines") for prefix in ("history", "incoming")
    )
    run = detect(
        spark, history_path, f"{tmp_path}/baseline", incoming_path, f"{tmp_path}/labels"
    )
    counters = query_duckdb(awkward_dir, f"({quality.QUALITY_COUNTERS_SQL})")
    expected = counters.set_index(["phase", "counter"])
    assert run.baseline.counters == expected.n_lines["PHASE1"].to_dict()
    assert run.labels.counters == expected.n_lines["PHASE2"].to_dict()

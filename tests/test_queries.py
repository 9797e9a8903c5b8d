"""Test every deterministic query against an independent SQL reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.support import assert_matches_sql
from wardsight.queries import (
    anomalies,
    charts,
    detection,
    detectors,
    enrichment,
    estimates,
    maintenance,
    quality,
    regions,
    streams,
)
from wardsight.queries.catalog import find_queries

REFERENCE_SQL = {
    detection.build_monthly_baseline: detection.MONTHLY_BASELINE_SQL,
    detection.label_with_stored_baseline: detection.LABELS_BY_STORED_BASELINE_SQL,
    detection.count_anomalies_by_region: detection.ARCHIVE_COUNTS_SQL,
    detection.detect_train_and_score: detection.COUNTS_BY_HISTORY_SQL,
    detection.detect_labels_only: detection.HISTORY_LABELS_SQL,
    detection.detect_with_supplied_baseline: detection.COUNTS_BY_STORED_BASELINE_SQL,
    quality.parse_transaction_lines: quality.TRANSACTIONS_SQL,
    quality.load_stored_baseline: quality.STORED_BASELINE_SQL,
    quality.parse_label_lines: quality.STORED_LABELS_SQL,
    quality.quarantine_rejected_lines: quality.REJECTED_LINES_SQL,
    quality.phase_quality_counters: quality.QUALITY_COUNTERS_SQL,
    quality.lines_without_baseline: quality.LINES_WITHOUT_BASELINE_SQL,
    quality.zero_spread_groups: quality.ZERO_SPREAD_GROUPS_SQL,
    quality.profile_columns: quality.COLUMN_PROFILE_SQL,
    quality.audit_label_archive: quality.CONTRADICTED_FLAGS_SQL,
    enrichment.clean_hospital_names: enrichment.SPELLINGS_SQL,
    enrichment.distinct_hospitals: enrichment.DISTINCT_HOSPITALS_SQL,
    enrichment.region_quotas: enrichment.REGION_QUOTAS_SQL,
    enrichment.registry_region_coverage: enrichment.REGISTRY_COVERAGE_SQL,
    enrichment.similar_hospital_names: enrichment.SIMILAR_NAMES_SQL,
    enrichment.hospital_name_clusters: enrichment.NAME_CLUSTERS_SQL,
    charts.amount_trend_report: charts.AMOUNT_TREND_SQL,
    charts.zscore_series_report: charts.ZSCORE_SERIES_SQL,
    charts.region_ranking_report: charts.REGION_RANKING_SQL,
    charts.anomalies_per_million: charts.ANOMALIES_PER_MILLION_SQL,
    detectors.score_billings: detectors.BILL_LABELS_SQL,
    detectors.fallback_baseline_labels: detectors.FALLBACK_LABELS_SQL,
    detectors.case_mix_labels: detectors.CASE_MIX_LABELS_SQL,
    detectors.leave_one_out_labels: detectors.LEAVE_ONE_OUT_LABELS_SQL,
    detectors.trailing_baseline_labels: detectors.TRAILING_LABELS_SQL,
    detectors.median_deviation_labels: detectors.MEDIAN_DEVIATION_LABELS_SQL,
    detectors.quartile_fence_outliers: detectors.FENCE_OUTLIERS_SQL,
    detectors.amount_percentile_ranks: detectors.PERCENTILE_RANKS_SQL,
    detectors.stay_amount_outliers: detectors.STAY_AMOUNT_OUTLIERS_SQL,
    detectors.double_billing_suspects: detectors.DOUBLE_BILLINGS_SQL,
    anomalies.threshold_sweep: anomalies.THRESHOLD_SWEEP_SQL,
    anomalies.detector_agreement: anomalies.DETECTOR_AGREEMENT_SQL,
    anomalies.anomaly_dashboard_cube: anomalies.DASHBOARD_CUBE_SQL,
    anomalies.monthly_anomaly_trend: anomalies.MONTHLY_TREND_SQL,
    anomalies.resend_effect_on_counts: anomalies.RESEND_EFFECT_SQL,
    anomalies.hospital_anomaly_excess: anomalies.ANOMALY_EXCESS_SQL,
    anomalies.hospital_anomaly_streaks: anomalies.ANOMALY_STREAKS_SQL,
    anomalies.top_anomalies_per_region: anomalies.TOP_ANOMALIES_SQL,
    anomalies.tune_threshold_on_audits: anomalies.THRESHOLD_SCORES_SQL,
    regions.amount_distribution_by_year: regions.AMOUNT_DISTRIBUTION_SQL,
    regions.amount_histogram: regions.AMOUNT_HISTOGRAM_SQL,
    regions.yearly_distribution_shift: regions.YEARLY_SHIFT_SQL,
    regions.condition_outbreak_signals: regions.OUTBREAK_SIGNALS_SQL,
    regions.regional_utilization_gaps: regions.UTILIZATION_SQL,
    regions.regional_level_shifts: regions.LEVEL_SHIFTS_SQL,
    regions.external_factor_correlations: regions.FACTOR_CORRELATIONS_SQL,
    regions.explain_mean_changes: regions.MEAN_CHANGES_SQL,
    regions.unlisted_region_effects: regions.UNLISTED_REGIONS_SQL,
    regions.grace_period_sweep: regions.GRACE_PERIOD_SWEEP_SQL,
    maintenance.merge_baseline_increment: maintenance.MERGED_BASELINE_SQL,
    maintenance.upsert_baseline_overrides: maintenance.OVERRIDDEN_BASELINE_SQL,
    maintenance.merge_billing_corrections: maintenance.CORRECTED_BILLS_SQL,
    maintenance.relabel_after_corrections: maintenance.CHANGED_FLAGS_SQL,
    maintenance.restate_late_months: maintenance.RESTATED_MONTHS_SQL,
    streams.stream_label_incoming: streams.INCOMING_LABELS_SQL,
    streams.stream_anomaly_counts: streams.LIVE_COUNTS_SQL,
    streams.stream_running_baseline: streams.RUNNING_BASELINE_SQL,
    streams.stream_feed_quality: streams.FEED_QUALITY_SQL,
    streams.stream_anomaly_bursts: streams.ANOMALY_BURSTS_SQL,
    streams.stream_enrich_admissions: streams.UNMATCHED_HOSPITALS_SQL,
    streams.stream_drop_resends: streams.CURRENT_BILLS_SQL,
    streams.stream_online_labels: streams.ONLINE_LABELS_SQL,
    streams.stream_month_close: streams.CLOSED_MONTHS_SQL,
    streams.stream_merge_corrections: streams.CORRECTED_BASELINE_SQL,
    estimates.approx_heavy_hospitals: estimates.HEAVY_HOSPITALS_SQL,
}

# Queries that take a different code path for skewed groups or lookups too large to broadcast.
SPLITTING = [
    anomalies.detector_agreement,
    charts.region_ranking_report,
    detection.detect_labels_only,
    detectors.amount_percentile_ranks,
    detectors.case_mix_labels,
    detectors.double_billing_suspects,
    detectors.fallback_baseline_labels,
    enrichment.hospital_name_clusters,
    maintenance.merge_billing_corrections,
    quality.lines_without_baseline,
    regions.amount_distribution_by_year,
    regions.yearly_distribution_shift,
    streams.stream_anomaly_counts,
]

# Queries without reference SQL return no rows for empty tables, except for these.
EMPTY_INPUT_ROW_COUNTS = {"approx_distinct_counts": 1, "forecast_monthly_baseline": 24}

CASES = [
    *product(["sample_dir", "awkward_dir"], REFERENCE_SQL),
    *product(["empty_dir"], find_queries().values()),
]


def check(spark, query, folder):
    result_df = query(spark, folder)
    if query in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[query], folder)
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since each small query uses only one core."""
    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["tables"], case["query"]): pool.submit(
                check, spark, case["query"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_returns_expected_result(outcomes, tables, query):
    outcomes[tables, query].result()


@pytest.mark.parametrize("query", SPLITTING)
def test_skew_handling_preserves_results(spark, query, awkward_dir, tight_limits):
    check(spark, query, awkward_dir)

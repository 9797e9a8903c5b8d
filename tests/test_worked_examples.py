"""Test detectors and reports on small synthetic datasets with hand-computed expected rows.

Several tests share one group: four bills of 10 and one of 60. Its mean and standard deviation
are both 20, so the z-scores are -0.5 and exactly 2.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tests.awkward import bill, write_tables
from tests.support import assert_rows
from wardsight.queries import anomalies, charts, detectors, quality, regions

FIVE_AMOUNTS = [10.0, 10.0, 10.0, 10.0, 60.0]
TWO_AMOUNTS = [10.0, 30.0]
REGION_WEIGHTS = [("North", 0, 1000), ("South", 1, 3000), ("Desert", 2, 0)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on groups of ``(amounts, columns)``. Bills get sequential IDs starting at 0."""

    def run_query(query, *groups, **tables):
        bills = [(amount, columns) for amounts, columns in groups for amount in amounts]
        rows = [
            bill(row_id, amount, **columns)
            for row_id, (amount, columns) in enumerate(bills)
        ]
        return query(spark, write_tables(tmp_path, {"billings": rows, **tables}))

    return run_query


def make_admission(year, month, day=1, **columns):
    return {"admission_date": date(year, month, day), **columns}


def test_baseline_falls_back_below_thirty_rows(run):
    labels_df = run(
        detectors.fallback_baseline_labels,
        (TWO_AMOUNTS * 15, {"hospital": "Thirty"}),
        ([10.0] * 29, {"region": "South", "hospital": "One short"}),
        ([30.0] * 29, {"region": "South", "hospital": None}),
        ([10.0] * 29, make_admission(2023, 1, region="West")),
        ([30.0] * 29, make_admission(2023, 2, region="West")),
    )
    levels = [("hospital_month", 30), ("region_month", 58), ("region", 58)]
    expected = [(*level, z, False) for level in levels for z in (-1.0, 1.0)]
    assert_rows(labels_df.drop("row_id").distinct(), expected)


def test_case_mix_groups_by_year_and_keeps_null_condition_separate(run):
    labels_df = run(
        detectors.case_mix_labels,
        ([10.0] * 4, {}),
        ([60.0], {"medical_condition": None}),
        ([80.0], make_admission(2023, 12, medical_condition=None)),
        ([70.0], make_admission(2024, 1, medical_condition=None)),
    )
    null_condition_rows = [
        (4, 2, -1.0, False, True),
        (5, 2, 1.0, False, True),
        (6, 1, 0.0, True, True),
    ]
    assert_rows(
        labels_df, [(i, 4, 0.0, True, False) for i in range(4)] + null_condition_rows
    )


def test_trailing_window_covers_twelve_calendar_months(run):
    labels_df = run(
        detectors.trailing_baseline_labels,
        (TWO_AMOUNTS, make_admission(2022, 1)),
        ([40.0], make_admission(2023, 1)),
        ([99.0], make_admission(2023, 2)),
        ([50.0], make_admission(2024, 3)),
    )
    unlabelled = [(i, 0, None, None) for i in (0, 1, 4)]
    assert_rows(labels_df, [*unlabelled, (2, 2, 2.0, True), (3, 1, 0.0, True)])


def test_single_non_collinear_point_has_max_mahalanobis_distance(run):
    def make_stays(region, n_short):
        short, long = (
            {"region": region, "discharge_date": date(2023, 5, d)} for d in (11, 20)
        )
        return ([10.0] * n_short, short), ([100.0] * 5, long), ([100.0], short)

    # If all but one of n points are collinear, that point has a squared distance of n - 1.
    outliers_df = run(
        detectors.stay_amount_outliers, *make_stays("Eleven", 5), *make_stays("Ten", 4)
    )
    assert_rows(outliers_df, [(10, 100.0, 1, 10.0)])


def test_double_billing_requires_previous_bill_within_three_days(run):
    resent_at = datetime(2023, 9, 1)
    suspects_df = run(
        detectors.double_billing_suspects,
        *(([5.0], make_admission(2023, 5, day, patient_id=1)) for day in (1, 4, 4, 8)),
        (
            [5.0],
            make_admission(2023, 5, 8, patient_id=1, bill_id=3, received_at=resent_at),
        ),
        ([7.0, 7.0], {"patient_id": 2}),
        ([8.0], {"patient_id": 2, "bill_id": 6, "received_at": resent_at}),
    )
    assert_rows(
        suspects_df,
        [(1, 0, 1, "Main Hospital", 5.0, 3), (2, 1, 1, "Main Hospital", 5.0, 0)],
    )


def test_threshold_is_inclusive(run):
    sweep_df = run(
        anomalies.threshold_sweep,
        (FIVE_AMOUNTS, {}),
        ([100.0] * 9 + [-100.0], make_admission(2023, 6)),
        ([7.0], make_admission(2023, 7)),
    )
    counts = {
        1.5: (1, 1),
        2.0: (1, 1),
        2.5: (0, 1),
        3.0: (0, 1),
        3.5: (0, 0),
        4.0: (0, 0),
    }
    assert_rows(
        sweep_df,
        [("North", t, 16, 1, *n, (1 + sum(n)) / 16) for t, n in counts.items()],
    )


def test_robust_detectors_flag_outliers_masked_in_z_score(run):
    # The median is 5 and the MAD is 2; the quartiles are 3 and 7, so the upper IQR fence is 13.
    amounts = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    agreement_df = run(
        anomalies.detector_agreement,
        ([*amounts, 14.0, 1000.0], {}),
        ([*amounts, 13.0, 16.0], make_admission(2023, 6)),
        ([*amounts, 16.0, 1000.0], make_admission(2023, 7)),
    )
    expected = [
        ("North", False, False, False, 22, 97.0),
        ("North", False, False, True, 1, 14.0),
        ("North", False, True, True, 1, 16.0),
        ("North", True, True, True, 3, 2016.0),
    ]
    assert_rows(agreement_df, expected)


def test_f1_tie_selects_higher_threshold(run):
    review_date = date(2023, 7, 1)
    reviews = [
        (0, review_date, False),
        (1, review_date, None),
        (4, review_date, False),
        (4, review_date, True),
    ]
    scores_df = run(
        anomalies.tune_threshold_on_audits, (FIVE_AMOUNTS, {}), audit_reviews=reviews
    )
    expected = [(n / 4, 1, 1, 0, 2 / 3, False) for n in (1, 2)]
    expected += [(n / 4, 1, 0, 0, 1.0, n == 8) for n in range(3, 9)]
    assert_rows(
        scores_df, expected + [(n / 4, 0, 0, 1, 0.0, False) for n in range(9, 17)]
    )


def test_month_without_bills_leaves_gap_in_trend(run):
    trend_df = run(
        anomalies.monthly_anomaly_trend,
        (FIVE_AMOUNTS, make_admission(2022, 12)),
        ([7.0], make_admission(2023, 1)),
        (TWO_AMOUNTS, make_admission(2023, 3)),
        (TWO_AMOUNTS, make_admission(2023, 12)),
    )
    expected = [
        ("North", "2022-12", 5, 1, 0.2, None, None, 0.2, 1),
        ("North", "2023-01", 1, 1, 1.0, 0.2, None, 2 / 6, 2),
        ("North", "2023-03", 2, 0, 0.0, None, None, 1 / 3, 2),
        ("North", "2023-12", 2, 0, 0.0, None, 0.2, 0.0, 2),
    ]
    assert_rows(trend_df, expected)


def test_resent_bill_can_mask_anomaly(run):
    counts_df = run(
        anomalies.resend_effect_on_counts,
        (FIVE_AMOUNTS, {}),
        ([60.0], {"bill_id": 4}),
        ([7.0, None], {"region": "South", "bill_id": 99}),
        (TWO_AMOUNTS, {"region": "West", "bill_id": None}),
    )
    assert_rows(
        counts_df, [("North", 6, 0, 5, 1), ("South", 1, 1, 0, 0), ("West", 2, 0, 2, 0)]
    )


def test_anomaly_excess_is_relative_to_high_bill_rate(run):
    months = [make_admission(2023, month) for month in (1, 2, 3)]
    hospital_amounts = [([10.0] * 3, "Low"), ([10.0], None), ([60.0], "High")]
    groups = [
        (amounts, {**month, "hospital": name})
        for month in months
        for amounts, name in hospital_amounts
    ]
    excess_df = run(
        anomalies.hospital_anomaly_excess, *groups, (TWO_AMOUNTS, {"hospital": "Calm"})
    )
    expected = [
        ("High", 3, 3, 0.6, 3.464102, True, 120.0),
        ("Low", 9, 0, 1.8, -1.5, False, 0.0),
        ("Calm", 2, 0, 0.0, None, False, 0.0),
    ]
    assert_rows(excess_df, expected)


def test_streak_spans_year_boundary_but_breaks_on_gap(run):
    single_bill_months = [
        (2022, 11),
        (2022, 12),
        (2023, 3),
        (2023, 4),
        (2023, 6),
        (2023, 7),
    ]
    streaks_df = run(
        anomalies.hospital_anomaly_streaks,
        *(([7.0], make_admission(*month)) for month in single_bill_months),
        ([10.0] * 9 + [99.0], make_admission(2023, 1)),
        ([10.0] * 10 + [99.0], make_admission(2023, 5)),
    )
    assert_rows(streaks_df, [("Main Hospital", "2022-11", "2023-01", 3, 12, 3)])


def test_histogram_bin_includes_lower_bound(run):
    histogram_df = run(
        regions.amount_histogram,
        ([-1.0, 0.0, 999.99, 1000.0], {}),
        ([5e6], make_admission(2023, 6)),
    )
    expected_bins = [
        (-1000.0, 1, 0, 0.2),
        (0.0, 2, 0, 0.4),
        (1000.0, 1, 0, 0.2),
        (5e6, 1, 1, 0.2),
    ]
    assert_rows(histogram_df, [("North", 2023, *bin_row) for bin_row in expected_bins])


def test_rate_requires_exact_region_match_and_nonzero_population(run):
    flagged = [
        f"{name},2020-01,1,3,true" for name in ("North", "North", "north", "Desert", "")
    ]
    lines = list(enumerate([*flagged, "South,2020-01,1,3,false"]))
    rates_df = run(
        charts.anomalies_per_million, label_lines=lines, region_weights=REGION_WEIGHTS
    )
    unmatched = [("north", 1, None, None), ("", 1, None, None)]
    assert_rows(
        rates_df, [("North", 2, 1000, 2000.0), ("Desert", 1, 0, None), *unmatched]
    )


def test_audit_accepts_either_flag_for_z_scores_of_zero_and_two(run):
    suffixes = (
        "-2.000001,false 1.999999,TRUE 0,true 2,false -2,true x,true 3,yes".split()
    )
    lines = [(i, f"R,2020-01,1,{suffix}") for i, suffix in enumerate(suffixes)]
    findings_df = run(quality.audit_label_archive, label_lines=lines).drop(
        "region", "year_month"
    )
    expected = [
        (0, -2.000001, "missed"),
        (1, 1.999999, "unfounded"),
        (6, 3.0, "missed"),
    ]
    assert_rows(findings_df, expected)


def test_outbreak_requires_five_patients_and_eight_weeks_of_history(run):
    def in_week(offset, **columns):
        return {"admission_date": date(2023, 1, 8) + timedelta(weeks=offset), **columns}

    signals_df = run(
        regions.condition_outbreak_signals,
        ([None] * 26, in_week(0)),
        ([None] * 6, in_week(7)),
        ([None] * 10, in_week(8)),
        ([None] * 5, in_week(8, region="West")),
        ([None] * 3, in_week(8, region="South")),
        ([None] * 3, in_week(8, region="South", patient_id=999)),
    )
    monday = date(2023, 2, 27)
    expected = [
        ("North", "Flu", monday, 10, 4.0, 3.0),
        ("West", "Flu", monday, 5, 0.0, 5.0),
    ]
    assert_rows(signals_df, expected)


def test_utilization_includes_regions_without_bills_or_population(run):
    gaps_df = run(
        regions.regional_utilization_gaps,
        ([300.0, -100.0], {"patient_id": 7}),
        ([200.0], {}),
        ([100.0], {"patient_id": None}),
        ([9.0], make_admission(2024, 1, region="Unlisted")),
        region_weights=REGION_WEIGHTS,
    )
    expected = [
        ("North", 2023, 2, 500.0, 200.0, 0.5, 4.0),
        ("South", 2023, 0, 0.0, 0.0, 0.0, 0.0),
        ("Desert", 2023, 0, 0.0, None, None, None),
    ]
    assert_rows(gaps_df, expected)


def test_cusum_resets_after_alarm(run):
    # Nine low and nine high months are one standard deviation from the mean, so each adds 0.5.
    months = [make_admission(2022 + n // 10, 1 + n % 10) for n in range(18)]
    shifts_df = run(
        regions.regional_level_shifts, *zip([[10.0]] * 9 + [[30.0]] * 9, months)
    )
    cusums = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 0.5, 1.0]
    expected = [(0.0, total, "fall" if total == 3.5 else "none") for total in cusums]
    expected += [(total, 0.0, "rise" if total == 3.5 else "none") for total in cusums]
    actual = [
        (round(row[3], 9), round(row[4], 9), row.alarm)
        for row in sorted(shifts_df.collect())
    ]
    assert actual == expected


def test_correlation_uses_factor_reading_as_of_month_start(run):
    readings = [
        (date(2019, 1, 1), 1.0),
        (date(2023, 1, 2), 3.0),
        (date(2023, 2, 1), math.nan),
    ]
    readings += [(date(2023, 3, 1), 0.0), (date(2023, 3, 1), 2.0)]
    factors = [("North", "smog", *reading) for reading in readings]
    factors += [
        ("North", "late", date(2023, 3, 1), 5.0),
        ("NORTH", "other", date(2020, 1, 1), 5.0),
    ]
    months = [([10.0 * month], make_admission(2023, month)) for month in (1, 2, 3)]
    correlations_df = run(
        regions.external_factor_correlations, *months, region_factors=factors
    )
    assert_rows(correlations_df, [("smog", 3, 0.5, None), ("late", 1, None, None)])


def test_mean_change_decomposes_into_price_and_mix_effects(run):
    changes_df = run(
        regions.explain_mean_changes,
        ([10.0, 10.0, 10.0], make_admission(2023, 1)),
        ([50.0], make_admission(2023, 1, medical_condition=None)),
        ([14.0], make_admission(2023, 2)),
        ([56.0, 56.0], make_admission(2023, 2, medical_condition=None)),
        ([74.0], make_admission(2023, 2, medical_condition="New")),
        ([99.0], make_admission(2023, 4)),
    )
    assert_rows(changes_df, [("North", "2023-02", 30.0, 4.0, 26.0)])


def test_misspelled_region_is_flagged_as_single_row_group(run):
    groups = (
        (FIVE_AMOUNTS, {}),
        ([10.0], {"region": " NORTH"}),
        (FIVE_AMOUNTS, {"region": "Atlantis"}),
    )
    effects_df = run(
        regions.unlisted_region_effects, *groups, region_weights=REGION_WEIGHTS
    )
    assert_rows(effects_df, [(" NORTH", "North", 1, 1, 1), ("Atlantis", None, 5, 1, 0)])


def test_grace_period_includes_last_day(run):
    sweep_df = run(
        regions.grace_period_sweep,
        ([1.0], {"received_at": datetime(2023, 6, 7, 23, 59)}),
        ([2.0], {"received_at": datetime(2023, 6, 8)}),
    )
    all_on_time = [
        ("North", days, 2, 0, 0.0, 0.0) for days in (14, 30, 60, 90, 180, 365)
    ]
    assert_rows(
        sweep_df,
        [("North", 0, 2, 2, 3.0, 1.0), ("North", 7, 2, 1, 2.0, 0.5), *all_on_time],
    )

"""Model tests based on held-out accuracy, optimality conditions and dense reference solutions."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.awkward import bill, write_tables
from tests.support import assert_rows, data_dir, query_duckdb, make_df
from wardsight.models import forecast, linear, mixture, rarity, segments
from wardsight.operators.bills import (
    score_bills,
    filter_usable_bills,
    get_latest_verdicts,
)
from wardsight.plans import learning
from wardsight.queries import models, sql
from wardsight.sources.tables import SCHEMAS, read_table
from wardsight.workspace import create_snapshot

POSITIVE_AMOUNTS_SQL = f"(FROM {sql.SCORED_BILLS} WHERE amount > 0)"
CUTOFF = models.TRAINING_CUTOFF
POST_CUTOFF_DATE = date(2024, 2, 1)


def make_billings_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["billings"])


def compute_roc_auc(scores, labels):
    n_positive = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def assert_effects_match_dense_ridge(spark, folder):
    bills = query_duckdb(folder, POSITIVE_AMOUNTS_SQL).dropna(subset="hospital")
    case_types = bills.groupby(
        ["medical_condition", "admission_type"], dropna=False
    ).ngroup()
    hospital_dummies = pd.get_dummies(bills.hospital)
    design = np.hstack([hospital_dummies, pd.get_dummies(case_types)]).astype(float)
    penalty = np.diag([10.0] * hospital_dummies.shape[1] + [0.0] * case_types.nunique())
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(bills.amount)
    )

    expected = zip(
        hospital_dummies.columns, hospital_dummies.sum(), np.exp(effects).tolist()
    )
    assert_rows(models.hospital_price_effects(spark, folder), expected, tolerance=1e-7)


def test_hospital_effects_match_dense_ridge(spark, folder):
    assert_effects_match_dense_ridge(spark, folder)


def test_hospital_effects_with_low_case_mix_overlap(spark, tmp_path):
    stays = [(h, h) for h in range(8) for _ in range(2**h * 10)] + [
        (h, h + 1) for h in range(7)
    ]
    rows = [
        bill(
            i,
            (1.0 + hospital) * 3**case_type,
            hospital=f"H{hospital}",
            admission_type=f"T{case_type}",
        )
        for i, (hospital, case_type) in enumerate(stays)
    ]
    assert_effects_match_dense_ridge(spark, write_tables(tmp_path, {"billings": rows}))


def test_expected_amount_model_halves_median_baseline_error(spark, sample_dir):
    bills = query_duckdb(sample_dir, POSITIVE_AMOUNTS_SQL)
    is_holdout = bills.admission_date >= pd.Timestamp(CUTOFF)
    predictions = models.expected_amount_model(spark, sample_dir).toPandas()

    assert sorted(predictions.row_id) == sorted(bills.row_id[is_holdout])
    log_mae = np.log(predictions.amount / predictions.expected_amount).abs().mean()
    assert (
        log_mae
        <= np.log(predictions.amount / bills.amount[~is_holdout].median()).abs().mean()
        / 2
    )
    assert predictions.is_overpriced.equals(
        predictions.amount >= 2 * predictions.expected_amount
    )


def test_models_handle_high_cardinality_conditions(spark, tmp_path):
    rng = np.random.default_rng(6)
    prices = rng.lognormal(8, 1, 2000)
    conditions = rng.integers(0, 2000, 16_000)
    is_improper = rng.random(16_000) < 0.05
    amounts = (
        prices[conditions] * rng.lognormal(0, 0.1, 16_000) * np.where(is_improper, 3, 1)
    )
    holdout_dates = {
        "admission_date": POST_CUTOFF_DATE,
        "discharge_date": date(2024, 2, 3),
    }
    rows = [
        bill(
            i,
            amount,
            medical_condition=f"C{condition}",
            **(holdout_dates if i % 4 == 0 else {}),
        )
        for i, (amount, condition) in enumerate(zip(amounts.tolist(), conditions))
    ]
    reviews = [
        (i, POST_CUTOFF_DATE, verdict) for i, verdict in enumerate(is_improper.tolist())
    ]
    folder = write_tables(tmp_path, {"billings": rows, "audit_reviews": reviews})

    predictions = models.expected_amount_model(spark, folder).toPandas()
    log_mae = np.log(predictions.amount / predictions.expected_amount).abs().mean()
    assert log_mae <= 0.3 * np.log(predictions.amount / np.median(amounts)).abs().mean()
    assert predictions.is_overpriced[~is_improper[predictions.row_id]].mean() < 0.01
    risks = models.improper_bill_classifier(spark, folder).toPandas()
    assert compute_roc_auc(risks.risk, pd.Series(is_improper[risks.bill_id])) > 0.97


def test_fits_confounded_effects_and_slopes(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 30, 600), "weight": rng.integers(1, 9, 600)}
    )
    pdf["b"], pdf["x"] = pdf.a // 8 + rng.integers(0, 2, 600), rng.normal(pdf.a, 9)
    pdf["label"] = np.sin(pdf.a) + pdf.b + pdf.x / 10
    pdf = pdf.astype({"a": str, "b": str})
    train_df = spark.createDataFrame(pdf).checkpoint()
    formula, effects = linear.fit_effects(train_df, ["x"], ["a", "b"])
    fitted_df = linear.with_effects(train_df, create_snapshot(effects), ["a", "b"])
    abs_residual = F.abs(col("label") - formula.column() - col("total_effect"))
    assert fitted_df.agg(F.max(abs_residual)).first()[0] < 0.02


def test_holdout_amounts_do_not_leak_into_predictions(spark, tmp_path, awkward_dir):
    billings = read_table(spark, awkward_dir, "billings")
    factor = when(col("admission_date") >= CUTOFF, 9).otherwise(1)
    inflated = billings.withColumn("amount", col("amount") * factor)
    original_predictions, inflated_predictions = (
        learning.flag_overpriced(df, CUTOFF, f"{tmp_path}/{name}")
        .select("row_id", "expected_amount")
        .collect()
        for name, df in [("plain", billings), ("changed", inflated)]
    )
    assert original_predictions and all(
        0 < row.expected_amount < np.inf for row in original_predictions
    )
    assert_rows(inflated_predictions, original_predictions)


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], (None, None)), ([bill(1, 100.0)], (100.0, True))]
)
def test_expected_amount_with_zero_or_one_training_row(
    spark, tmp_path, earlier, expected
):
    unseen = bill(
        2,
        500.0,
        admission_date=POST_CUTOFF_DATE,
        hospital="New",
        medical_condition=None,
        age=999,
    )
    actual = learning.flag_overpriced(
        make_billings_df(spark, [*earlier, unseen]), CUTOFF, str(tmp_path)
    )
    assert_rows(actual.select("expected_amount", "is_overpriced"), [expected])


def test_risk_scores_outperform_z_scores_on_holdout_auc(spark, tmp_path, sample_dir):
    bills = query_duckdb(
        sample_dir,
        f"(FROM {sql.SCORED_BILLS} SEMI JOIN {sql.LATEST_DELIVERIES} USING (row_id))",
    )
    holdout = bills[bills.admission_date >= pd.Timestamp(CUTOFF)]
    reviews = read_table(spark, sample_dir, "audit_reviews")
    risks = models.improper_bill_classifier(spark, sample_dir).toPandas()
    assert sorted(risks.bill_id) == sorted(holdout.bill_id)

    labelled = risks.merge(holdout).merge(get_latest_verdicts(reviews).toPandas())
    z_score_auc = compute_roc_auc(labelled.z_score.abs(), labelled.is_improper)
    assert compute_roc_auc(labelled.risk, labelled.is_improper) >= z_score_auc + 0.15

    training_reviews = reviews.join(spark.createDataFrame(risks), "bill_id", "anti")
    billings = read_table(spark, sample_dir, "billings")
    retrained_risks = learning.predict_risk_scores(
        billings, training_reviews, CUTOFF, str(tmp_path)
    )
    assert_rows(retrained_risks, risks.itertuples(index=False), tolerance=1e-7)


def test_edge_case_bills_have_valid_risk_scores(spark, awkward_dir):
    risks = models.improper_bill_classifier(spark, awkward_dir).toPandas()
    bills = query_duckdb(awkward_dir, sql.usable(sql.LATEST_DELIVERIES))
    assert sorted(risks.bill_id) == sorted(
        bills.bill_id[bills.admission_year >= CUTOFF.year]
    )
    assert risks.risk.between(0, 1).all()


def test_classifier_trains_on_single_label(spark, tmp_path):
    billings = make_billings_df(
        spark, [bill(1, 100.0), bill(2, 100.0, admission_date=POST_CUTOFF_DATE)]
    )
    reviews = make_df(spark, [(1, POST_CUTOFF_DATE, False)], SCHEMAS["audit_reviews"])
    [row] = learning.predict_risk_scores(
        billings, reviews, CUTOFF, str(tmp_path)
    ).collect()
    assert 0 <= row.risk < 0.5


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, folder):
    actual = models.hospital_peer_segments(spark, folder).toPandas()
    profiles_sql = f"""(SELECT hospital, count(*), avg(ln(amount)), avg(is_anomaly::INT)
                    FROM {POSITIVE_AMOUNTS_SQL} WHERE hospital IS NOT NULL GROUP BY ALL)"""
    assert_rows(actual.values[:, :4], query_duckdb(folder, profiles_sql).values)

    points = np.column_stack(
        [np.log(actual.n_rows), actual.mean_log_amount, actual.anomaly_rate]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(actual.segment) == set(range(5))
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert actual.distance.tolist() == pytest.approx(
        distances[actual.index, actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[0.1] * 7, [1.0, 1.0, 2.0, 3.0, 3.0, 3.0]])
def test_one_segment_per_profile_with_fewer_than_k_distinct_profiles(spark, amounts):
    rows = [bill(i, x, hospital=f"H{i}", region=f"R{i}") for i, x in enumerate(amounts)]
    actual = segments.cluster_hospitals(
        score_bills(filter_usable_bills(make_billings_df(spark, rows)))
    ).toPandas()
    assert actual.segment.nunique() == len(set(amounts))
    assert actual.distance.max() < 1e-9


def test_kmeans_reseeds_empty_clusters_from_farthest_point(spark):
    rows = [
        (x + noise, 0.0, 0.0) for x in (0.0, 10.0, 20.0, 30.0) for noise in (-1.0, 1.0)
    ]
    points = make_df(spark, rows, "size double, price double, rate double")
    initial_centroids = [
        [15.0, 0.0, 0.0],
        [99.0, 9.0, 9.0],
        [99.0, 9.0, 9.0],
        [-99.0, 0.0, 0.0],
    ]
    assignments = segments.run_kmeans(points, initial_centroids, 4).toPandas()
    assert list(assignments.segment.value_counts()) == [2, 2, 2, 2]
    assert set(assignments.distance) == {1.0}


def test_mixture_raises_when_no_better_than_single_gaussian(spark):
    rows = [("R", math.exp(0.001 + 0.008 * (i % 2))) for i in range(200)]
    bills = make_df(spark, rows, "region string, amount double")
    with pytest.raises(Exception, match="better than one normal"):
        mixture.fit_amount_mixture(bills, min_stddev=0.001).collect()


def assert_mixture_converged(fit, x):
    def weighted_density(weight, mean, stddev):
        return (
            weight
            * np.exp(-(((x - mean) / stddev) ** 2) / 2)
            / (stddev * np.sqrt(2 * np.pi))
        )

    low_density = weighted_density(fit.low_weight, fit.low_mean, fit.low_stddev)
    high_density = weighted_density(1 - fit.low_weight, fit.high_mean, fit.high_stddev)
    posterior = low_density / (low_density + high_density)
    assert fit.n_rows == len(x)
    assert 0 < fit.low_weight < 1 and fit.low_mean <= fit.high_mean
    assert min(fit.low_stddev, fit.high_stddev) >= 0.1
    assert fit.log_likelihood == pytest.approx(
        np.log(low_density + high_density).mean()
    )
    assert fit.log_likelihood > -np.log(2 * np.pi * np.e * x.var()) / 2
    em_update = (
        posterior.mean(),
        np.average(x, weights=posterior),
        np.average(x, weights=1 - posterior),
    )
    assert em_update == pytest.approx(
        (fit.low_weight, fit.low_mean, fit.high_mean), abs=0.01
    )


def test_fits_mixture_for_every_eligible_region(spark, folder):
    regions = query_duckdb(folder, POSITIVE_AMOUNTS_SQL).groupby("region").amount
    log_amounts = {region: np.log(amounts.to_numpy()) for region, amounts in regions}
    fits = models.amount_mixture_baseline(spark, folder).collect()
    eligible = [
        region for region, x in log_amounts.items() if len(x) >= 100 and x.std() > 0.1
    ]
    assert sorted(fit.region for fit in fits) == sorted(eligible)
    for fit in fits:
        assert_mixture_converged(fit, log_amounts[fit.region])


def test_mixture_converges_on_typical_and_degenerate_distributions(spark):
    rng = np.random.default_rng(4)
    log_amounts = {
        "two regimes": np.append(rng.normal(5, 0.3, 700), rng.normal(8, 0.5, 300)),
        "one regime": rng.normal(5, 1, 20_000),
        "barely spread": rng.normal(5, 0.105, 3000),
        "two tariffs": np.log([300.0] * 90 + [800.0] * 30),
        "flat but one": np.log([300.0] * 200 + [1.0]),
    }
    rows = [
        (region, float(amount))
        for region, x in log_amounts.items()
        for amount in np.exp(x)
    ]
    fits = mixture.fit_amount_mixture(
        make_df(spark, rows, "region string, amount double")
    ).collect()
    assert len(fits) == len(log_amounts)
    for fit in fits:
        assert_mixture_converged(fit, log_amounts[fit.region])
        if fit.region == "two regimes":
            assert fit[2:7] == pytest.approx((0.7, 5, 0.3, 8, 0.5), abs=0.06)


def test_forecast_error_is_comparable_to_prior_year_baseline(spark, sample_dir):
    bills = query_duckdb(sample_dir, sql.USABLE_BILLS)
    last_year = (
        bills[bills.year_month.between("2023-07", "2024-06")].groupby("region").amount
    )
    forecasts = models.forecast_monthly_baseline(spark, sample_dir).toPandas()
    assert len(forecasts) == 12 * 6
    joined = forecasts.merge(query_duckdb(sample_dir, sql.baseline(sql.USABLE_BILLS)))
    for stat, pooled in [("mean", last_year.mean()), ("stddev", last_year.std(ddof=0))]:
        mae = (joined[f"{stat}_forecast"] - joined[stat]).abs().mean()
        assert mae <= 1.1 * (joined.region.map(pooled) - joined[stat]).abs().mean()


def test_forecast_includes_old_bills_and_excludes_future_bills(spark):
    rows = [
        bill(1, 100.0, region="Old", admission_date=date(1970, 1, 1)),
        bill(2, 9e9, region="Old", admission_date=date(2024, 7, 1)),
        bill(3, 100.0, region="New", admission_date=date(2024, 8, 1)),
    ]
    regions = make_df(spark, [("Old",), ("New",)], "region string")
    bills = filter_usable_bills(make_billings_df(spark, rows))
    forecasts = forecast.forecast_baseline(bills, regions, date(2024, 7, 1), months=1)
    assert_rows(
        forecasts,
        [("Old", "2024-07", 1, 100.0, 0.0), ("New", "2024-07", 0, None, None)],
    )


def test_old_history_contributes_to_seasonality(spark):
    months = [date(2019, month, 1) for month in range(1, 13)] + [date(2024, 6, 1)]
    rows = [
        bill(0, 200.0 if day.month == 8 else 100.0, admission_date=day)
        for day in months
    ]
    replicated_df = make_billings_df(spark, rows).withColumn(
        "copy", expr("explode(sequence(1, 30000))")
    )
    regions = make_df(spark, [("North",)], "region string")
    forecasts = forecast.forecast_baseline(
        filter_usable_bills(replicated_df), regions, date(2024, 7, 1), months=2
    )
    july, august = (row.mean_forecast for row in sorted(forecasts.collect()))
    assert 1.7 < august / july < 2


def test_injected_outliers_rank_highest_with_correct_reason(spark):
    outliers = {
        "amount": bill(1, 1e7),
        "stay": bill(2, 1000.0, discharge_date=date(2023, 5, 1)),
        "age": bill(3, 1000.0, age=999),
        "condition": bill(4, 1000.0, medical_condition=None),
        "insurer": bill(5, 1000.0, insurer="Unheard Of"),
        "region": bill(6, 1000.0, region="Elsewhere"),
        "hospital": bill(7, 1000.0, hospital="Never Seen"),
        "admission_type": bill(8, 1000.0, admission_type="Odd"),
        "amount_kind": bill(9, -1000.0),
    }
    inliers = [bill(i, 800.0 + i, age=20 + i % 50) for i in range(10, 400)]
    scores = rarity.with_outlier_scores(
        make_billings_df(spark, [*outliers.values(), *inliers])
    ).toPandas()
    assert list(
        scores.nlargest(9, "outlier_score").sort_values("row_id").main_reason
    ) == [*outliers]


def test_extreme_amount_in_singleton_group_ranks_highest(spark):
    rows = [
        bill(1, 1e9, admission_type="Lone"),
        *(bill(i, 800.0 + i) for i in range(10, 400)),
    ]
    scores = rarity.with_outlier_scores(make_billings_df(spark, rows)).toPandas()
    top_outlier = scores.loc[scores.outlier_score.idxmax()]
    assert (top_outlier.row_id, top_outlier.main_reason) == (1, "amount")


def test_amounts_inflated_100x_rank_in_top_percentile(spark):
    billings = read_table(spark, data_dir("sf0.1"), "billings")
    is_injected = expr("row_id % 700 = 0 AND amount BETWEEN 1 AND 1e9")
    inflated = billings.withColumns(
        {
            "planted": is_injected,
            "amount": col("amount") * when(is_injected, 100).otherwise(1),
        }
    )
    scores = (
        rarity.with_outlier_scores(inflated)
        .select("planted", "outlier_score")
        .toPandas()
    )
    top_percentile = scores.nlargest(len(scores) // 100, "outlier_score")
    assert top_percentile.planted.sum() >= 0.9 * scores.planted.sum() > 150


def test_every_row_has_finite_outlier_score(spark, folder):
    scores = models.unsupervised_outlier_scores(spark, folder).toPandas()
    assert sorted(scores.row_id) == sorted(query_duckdb(folder, "billings").row_id)
    assert scores.outlier_score.between(0, 100).all()

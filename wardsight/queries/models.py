"""Queries that fit and apply statistical and ML models to the billing data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardsight.models import forecast, hospital_effects, mixture, rarity, segments
from wardsight.plans import learning
from wardsight.queries.inputs import read_scored_bills, read_usable_bills
from wardsight.sources.tables import read_table
from wardsight.workspace import new_checkpoint_path

TRAINING_CUTOFF = date(2024, 1, 1)
FORECAST_START = date(2024, 7, 1)


def hospital_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a case-mix-adjusted price index for each hospital."""
    return hospital_effects.hospital_price_effects(read_usable_bills(spark, data_dir))


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on pre-2024 bills and flag later ones at 2x the prediction or more."""
    billings = read_table(spark, data_dir, "billings")
    predictions = learning.flag_overpriced(
        billings, TRAINING_CUTOFF, new_checkpoint_path(spark, "price-model")
    )
    return predictions.select("row_id", "amount", "expected_amount", "is_overpriced")


def improper_bill_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on audited pre-2024 bills and predict the probability that a later bill is improper."""
    billings = read_table(spark, data_dir, "billings")
    reviews = read_table(spark, data_dir, "audit_reviews")
    return learning.predict_risk_scores(
        billings, reviews, TRAINING_CUTOFF, new_checkpoint_path(spark, "risk-model")
    )


def hospital_peer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups and compute each one's distance from its cluster."""
    return segments.cluster_hospitals(read_scored_bills(spark, data_dir))


def amount_mixture_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model with a low-cost and a high-cost component to each region's amounts."""
    return mixture.fit_amount_mixture(read_usable_bills(spark, data_dir))


def forecast_monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the monthly baselines for the second half of 2024 from earlier bills."""
    regions = read_table(spark, data_dir, "region_weights")
    return forecast.forecast_baseline(
        read_usable_bills(spark, data_dir), regions, FORECAST_START
    )


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rarity-based outlier score for each row and identify its most unusual feature."""
    billings = read_table(spark, data_dir, "billings")
    detail_columns = [
        name for name in billings.columns if name not in ("row_id", "bill_id")
    ]
    return rarity.with_outlier_scores(billings).drop(*detail_columns)

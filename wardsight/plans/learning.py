"""Jobs that train on historical bills, save the model, and reload it to score later bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardsight.models.linear import LinearModel
from wardsight.models.prices import PRICE_INPUTS, PriceModel
from wardsight.models.risk import fit_risk_model, with_risk, with_risk_features
from wardsight.operators.bills import (
    get_latest_deliveries,
    filter_usable_bills,
    get_latest_verdicts,
)
from wardsight.workspace import checkpoint


def flag_overpriced(
    billings: DataFrame, cutoff: date, model_path: str, ratio_threshold: float = 2.0
) -> DataFrame:
    """Return bills admitted on or after ``cutoff``, with ``expected_amount`` and ``is_overpriced``.

    Only usable bills with a positive amount are included. Both columns are null if there are no
    earlier bills to train on.
    """
    predictions = _predict_expected_amounts(
        filter_usable_bills(billings).filter("amount > 0"), cutoff, model_path
    )
    scoring_df = predictions.filter(col("admission_date") >= cutoff)
    return scoring_df.withColumn(
        "is_overpriced", col("amount") >= ratio_threshold * col("expected_amount")
    )


def predict_risk_scores(
    billings: DataFrame, reviews: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return ``bill_id, risk`` for the current usable bills admitted on or after ``cutoff``.

    The model is trained only on verdicts for earlier bills. If there are none, every risk is 0.5.
    """
    bills = checkpoint(
        filter_usable_bills(
            get_latest_deliveries(billings, "patient_id", *PRICE_INPUTS)
        )
    )
    predictions = _predict_expected_amounts(bills, cutoff, f"{model_path}/prices")
    input_columns = (
        "bill_id",
        "patient_id",
        "hospital",
        "admission_date",
        "amount",
        "expected_amount",
    )
    features = with_risk_features(checkpoint(predictions.select(*input_columns)))

    spark = billings.sparkSession
    risk_model_path = f"{model_path}/risk.json"
    training_df = features.filter(col("admission_date") < cutoff).join(
        get_latest_verdicts(reviews), "bill_id"
    )
    fit_risk_model(training_df).save(spark, risk_model_path)
    scoring_df = features.filter(col("admission_date") >= cutoff)
    return with_risk(scoring_df, LinearModel.load(spark, risk_model_path)).select(
        "bill_id", "risk"
    )


def _predict_expected_amounts(
    bills: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on bills admitted before ``cutoff`` and predict ``expected_amount`` for all bills."""
    model = PriceModel.fit(bills.filter(col("admission_date") < cutoff))
    if model is None:
        return bills.selectExpr("*", "double(NULL) AS expected_amount")
    model.save(model_path)
    return PriceModel.load(bills.sparkSession, model_path).predict(bills)

"""Logistic regression for the probability that a bill is improper, trained on audit verdicts."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from wardsight.models.linear import LinearModel
from wardsight.operators.joins import join_lookup
from wardsight.workspace import create_snapshot

# ``markup`` is ln(billed / expected amount). Hinge features make its effect piecewise linear.
_FEATURES = {
    "markup_over_0": "greatest(markup, 0D)",
    "markup_over_30": "greatest(markup - 0.3D, 0D)",
    "markup_over_60": "greatest(markup - 0.6D, 0D)",
    "markup_over_100": "greatest(markup - 1D, 0D)",
    "round_amount": "double(is_round)",
    "refund": "double(amount <= 0)",
    "has_twin": "double(n_twins IS NOT NULL)",
    "hospital_markup_rate": "coalesce(markup_rate, 0D)",
    "hospital_round_rate": "coalesce(round_rate, 0D)",
}

# Pseudo-count of ordinary bills that shrinks each hospital's rates towards zero.
_PRIOR_BILLS = 20


def with_risk_features(priced_bills: DataFrame) -> DataFrame:
    """Add risk features to usable bills that have an ``expected_amount``, one row per bill.

    The features cover the markup over the expected amount, whether the amount is suspiciously round,
    whether the stay has a duplicate bill, and the hospital's rates of marked-up and round amounts.
    None of them is derived from audit verdicts.
    """
    stay_keys = ["patient_id", "hospital", "amount"]
    stay_counts = (
        priced_bills.dropna(subset=stay_keys)
        .groupBy(*stay_keys)
        .agg(F.expr("count(*) - 1 AS n_twins"))
    )
    df = priced_bills.selectExpr(
        "*",
        "least(coalesce(ln(amount / expected_amount), 0D), 2D) AS markup",
        "amount % 100 = 0 AS is_round",
    )
    hospital_rates = (
        df.filter("hospital IS NOT NULL")
        .groupBy("hospital")
        .agg(
            F.expr(
                f"count_if(markup > ln(2)) / (count(*) + {_PRIOR_BILLS}) AS markup_rate"
            ),
            F.expr(f"count_if(is_round) / (count(*) + {_PRIOR_BILLS}) AS round_rate"),
        )
    )
    df = join_lookup(df, stay_counts.filter("n_twins > 0"), stay_keys, "left")
    df = join_lookup(df, hospital_rates, ["hospital"], "left")
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return df.selectExpr(*priced_bills.columns, *feature_exprs)


def fit_risk_model(training_df: DataFrame) -> LinearModel:
    """Fit the log odds of ``is_improper`` on the risk features. Empty input gives log odds of 0."""
    examples = create_snapshot(
        training_df.selectExpr(*_FEATURES, "double(is_improper) AS label")
    )
    if examples.n_rows == 0:
        return LinearModel(0.0, {})
    # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4)
    return LinearModel.fit(estimator, examples.rows, list(_FEATURES))


def with_risk(features: DataFrame, model: LinearModel) -> DataFrame:
    """Replace the feature columns with ``risk``, the predicted probability."""
    return features.withColumn("risk", 1 / (1 + exp(-model.column()))).drop(*_FEATURES)

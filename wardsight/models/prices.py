"""Expected price of a stay: a log-linear model of its features, multiplied by a hospital effect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, ln

from wardsight.models.linear import LinearModel, fit_effects, with_effects
from wardsight.workspace import create_snapshot

_CATEGORIES = ("medical_condition", "admission_type", "insurer", "region")
PRICE_INPUTS = (
    *_CATEGORIES,
    "age",
    "hospital",
    "admission_date",
    "discharge_date",
    "amount",
)

# An out-of-range length of stay or age is treated as missing and imputed with a typical value.
_NIGHTS = "datediff(discharge_date, admission_date)"
_STAY_FEATURES = {
    "nights_known": f"if({_NIGHTS} BETWEEN 0 AND 365, 1D, 0D)",
    "log_nights": f"if({_NIGHTS} BETWEEN 0 AND 365, log1p({_NIGHTS}), 1D)",
    "root_nights": f"if({_NIGHTS} BETWEEN 0 AND 365, sqrt({_NIGHTS}), 1D)",
}
_DEFAULT_AGE = 50
_AGE = f"double(if(age BETWEEN 0 AND 120, age, {_DEFAULT_AGE}))"

# Pseudo-count of zero-residual bills that shrinks each hospital's effect towards zero.
_PRIOR_BILLS = 5


@dataclass(frozen=True)
class PriceModel:
    """A linear model of a stay's log price, plus a table of ``category, level, effect``.

    Each condition, insurer and hospital has its own effect, with no limit on cardinality.
    """

    stays: LinearModel
    effects: DataFrame

    @classmethod
    def fit(cls, bills: DataFrame) -> PriceModel | None:
        """Fit the model on usable bills with a positive amount, or return None if there are none."""
        features = _with_features(bills.filter("amount > 0"))
        # Aggregate similar stays into weighted examples so the regression does not grow with the
        # bill count. Two age buckets are enough to estimate the age coefficient.
        examples = create_snapshot(
            features.groupBy(
                *_CATEGORIES, *_STAY_FEATURES, col("years") > _DEFAULT_AGE
            ).agg(
                F.expr("count(*) AS weight"),
                F.expr("avg(years) AS years"),
                F.expr("avg(ln(amount)) AS label"),
            )
        )
        if examples.n_rows == 0:
            return None
        stay_model, effects = fit_effects(
            examples.rows, [*_STAY_FEATURES, "years"], _CATEGORIES
        )
        hospital_bills = with_effects(
            features.filter("hospital IS NOT NULL"),
            create_snapshot(effects),
            _CATEGORIES,
        )
        residual = ln("amount") - stay_model.column() - col("total_effect")
        effect = (F.sum(residual) / (count("*") + _PRIOR_BILLS)).alias("effect")
        hospital_effects = hospital_bills.groupBy("hospital").agg(effect)
        return cls(
            stay_model,
            effects.union(
                hospital_effects.select(lit("hospital"), "hospital", "effect")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        """Load a model written by ``save``."""
        stay_model = LinearModel.load(spark, f"{folder}/stays.json")
        return cls(stay_model, spark.read.parquet(f"{folder}/effects"))

    def save(self, folder: str) -> None:
        """Save the model to a new folder. An existing model is never overwritten."""
        self.effects.write.parquet(f"{folder}/effects")
        self.stays.save(self.effects.sparkSession, f"{folder}/stays.json")

    def predict(self, bills: DataFrame) -> DataFrame:
        """Add ``expected_amount``, tolerating missing, out-of-range and unseen values."""
        categories = [*_CATEGORIES, "hospital"]
        features = with_effects(
            _with_features(bills), create_snapshot(self.effects), categories
        )
        expected = exp(self.stays.column() + col("total_effect"))
        return features.select(*bills.columns, expected.alias("expected_amount"))


def _with_features(bills: DataFrame) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in _STAY_FEATURES.items())
    return bills.selectExpr("*", *feature_exprs, f"{_AGE} AS years")

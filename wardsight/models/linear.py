"""Linear models scored with a column expression and a few lookup joins.

Scoring with an MLlib pipeline builds several vectors per row and is about twenty times slower. A
model also serializes to a small JSON file in which an auditor can read every coefficient.
Categorical effects are stored in a table, since there may be millions of levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit

from wardsight.models.solver import STATE_COLUMNS, solve_conjugate_gradient
from wardsight.operators.joins import join_lookup
from wardsight.sources import files
from wardsight.workspace import Snapshot

# Shrink each effect as if its level had exactly average pseudo-observations of this total weight.
_RIDGE_PENALTY = 0.1
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per numeric column."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, numeric_cols: Sequence[str]
    ) -> LinearModel:
        """Fit a linear MLlib estimator. Checkpoint ``train_df`` first; it is read several times."""
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(array(*numeric_cols)))
        )
        return cls(
            model.intercept,
            dict(zip(numeric_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        params = files.read_json_metadata(spark, path)
        if params is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_note(spark, path, asdict(self))

    def column(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (f"{slope}D * {name}" for name, slope in self.slopes.items())
        return expr(" + ".join([f"{self.intercept}D", *terms]))


def with_effects(
    df: DataFrame,
    effects: Snapshot,
    categorical_cols: Sequence[str],
    effect_col: str = "effect",
) -> DataFrame:
    """Add ``total_effect``: the sum of ``effect_col`` over the row's ``category, level`` pairs.

    Null is treated as a regular level, and levels missing from ``effects`` contribute zero.
    """
    effect_lookup = effects.rows.select(
        "category", "level", col(effect_col).alias("_effect")
    )
    df = df.withColumn("total_effect", lit(0.0))
    for name in categorical_cols:
        category_effects = replace(
            effects, rows=effect_lookup.filter(col("category") == name).drop("category")
        )
        joined = join_lookup(
            df.withColumn("level", col(name)), category_effects, ["level"], "left"
        )
        total = expr("total_effect + coalesce(_effect, 0D)")
        df = joined.withColumn("total_effect", total).drop("level", "_effect")
    return df


def fit_effects(
    train_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> tuple[LinearModel, DataFrame]:
    """Regress ``label`` on numeric and categorical columns by least squares, using ``weight``.

    Returns the model for the numeric columns and a table of ``category, level, effect``.
    Checkpoint ``train_df`` first; it is read once per iteration.
    """
    label_mean, feature_means, whitening = _fit_decorrelation(train_df, numeric_cols)
    # Solve for each whitened numeric component as if it were a category with a single level.
    components = {
        f"axis_{i}": LinearModel(
            -feature_means @ loadings, dict(zip(numeric_cols, loadings))
        ).column()
        for i, loadings in enumerate(whitening.T)
    }
    whitened_df = train_df.withColumns(components)
    terms = [
        *(
            f"struct('{name}' AS category, {name} AS level, 1D AS x)"
            for name in categorical_cols
        ),
        *(
            f"struct('{name}' AS category, '' AS level, {name} AS x)"
            for name in components
        ),
    ]

    def sum_by_level(df: DataFrame, value: Column) -> DataFrame:
        inlined_terms = inline(expr(f"array({', '.join(terms)})"))
        exploded = df.withColumn("value", value).select(
            "weight", "value", inlined_terms
        )
        return exploded.groupBy("category", "level").agg(
            expr(f"sum(weight * x * x) + {_RIDGE_PENALTY}D AS size"),
            expr("sum(weight * x * value) AS image"),
        )

    def matvec(state: Snapshot) -> DataFrame:
        direction_df = with_effects(whitened_df, state, categorical_cols, "direction")
        value = LinearModel(
            0.0, collect_component_values(state, "direction")
        ).column() + col("total_effect")
        joined = join_lookup(
            sum_by_level(direction_df, value), state, ["category", "level"]
        )
        penalized = expr(f"image + {_RIDGE_PENALTY}D * direction AS image")
        return joined.select("category", "level", *STATE_COLUMNS, "size", penalized)

    def collect_component_values(state: Snapshot, value_col: str) -> dict[str, float]:
        component_df = state.rows.filter(col("category").isin(*components)).select(
            "category", value_col
        )
        return dict(sorted(component_df.collect()))

    rhs = sum_by_level(whitened_df, col("label") - label_mean)
    solution = solve_conjugate_gradient(rhs, matvec, ["category", "level"], _TOLERANCE)
    component_effects = collect_component_values(solution, "effect")
    slopes = whitening @ [component_effects[name] for name in components]
    model = LinearModel(
        float(label_mean - feature_means @ slopes),
        dict(zip(numeric_cols, slopes.tolist())),
    )
    level_effects = solution.rows.filter(col("category").isin(*categorical_cols))
    return model, level_effects.select("category", "level", "effect")


def _fit_decorrelation(
    train_df: DataFrame, numeric_cols: Sequence[str]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted label mean, feature means and whitening matrix of the numeric columns."""
    products = [f"{a} * {b}" for a in numeric_cols for b in numeric_cols]
    mean_exprs = (
        f"sum(weight * {value}) / sum(weight)"
        for value in ["label", *numeric_cols, *products]
    )
    label_mean, *moments = train_df.selectExpr(*mean_exprs).first()
    feature_means, second_moments = np.split(np.array(moments), [len(numeric_cols)])
    variances, eigenvectors = np.linalg.eigh(
        second_moments.reshape(len(numeric_cols), -1)
        - np.outer(feature_means, feature_means)
    )
    has_variance = variances > 1e-9
    return (
        label_mean,
        feature_means,
        eigenvectors[:, has_variance] / np.sqrt(variances[has_variance]),
    )

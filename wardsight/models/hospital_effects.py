"""Relative hospital prices, adjusted for case mix.

The model is ``ln(amount) = hospital effect + case effect``, fitted by least squares with a ridge
penalty on the hospital effects. Given the case effects, a hospital's effect is its shrunk mean
residual. Substituting that leaves a linear system in the case effects alone, which is solved by
conjugate gradients. Both sets of effects stay in DataFrames; only dot products are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardsight.models.solver import STATE_COLUMNS, solve_conjugate_gradient
from wardsight.operators.joins import join_lookup
from wardsight.session import get_max_group_rows
from wardsight.workspace import Snapshot, cached, create_snapshot

CASE = ("medical_condition", "admission_type")

# The fit has converged when the typical residual case effect per bill is below this value.
_TOLERANCE = 1e-10


def hospital_price_effects(bills: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return ``hospital, n_rows, price_index`` from usable bills; 1.1 means 10% more expensive."""
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    totals = create_snapshot(
        bills.filter("amount > 0 AND hospital IS NOT NULL")
        .groupBy("hospital", *CASE)
        .agg(expr("count(*) AS n"), expr("avg(ln(amount)) AS level")),
        mean=expr("coalesce(sum(n * level) / sum(n), 0D)"),
    )
    hospital_cases = totals.rows.withColumn(
        "level", col("level") - totals.measures["mean"]
    )
    # Every iteration aggregates by hospital, so repartition and sort once up front.
    n_partitions = totals.n_rows // get_max_group_rows(bills.sparkSession) + 1
    with cached(
        hospital_cases.repartition(n_partitions, "hospital").sortWithinPartitions(
            "hospital"
        )
    ) as partitioned:
        case_effects = _fit_case_effects(partitioned, penalty)
    price_index = expr(
        f"exp(sum(n * (level - effect)) / (sum(n) + {penalty}D)) AS price_index"
    )
    return (
        join_lookup(hospital_cases, case_effects, CASE)
        .groupBy("hospital")
        .agg(expr("sum(n) AS n_rows"), price_index)
    )


def _fit_case_effects(hospital_cases: DataFrame, penalty: float) -> Snapshot:
    def matvec(state: Snapshot) -> DataFrame:
        return _sum_residuals_by_case(
            join_lookup(hospital_cases, state, CASE),
            "direction",
            penalty,
            *STATE_COLUMNS,
        )

    rhs = _sum_residuals_by_case(hospital_cases, "level", penalty)
    return solve_conjugate_gradient(rhs, matvec, CASE, _TOLERANCE)


def _sum_residuals_by_case(
    hospital_cases: DataFrame, value_col: str, penalty: float, *passthrough_cols: str
) -> DataFrame:
    """Return each case's bill count (``size``) and sum net of hospital effects (``image``)."""
    window_sql = "OVER (PARTITION BY hospital)"
    hospital_effect = expr(
        f"sum(n * {value_col}) {window_sql} / (sum(n) {window_sql} + {penalty}D)"
    )
    return (
        hospital_cases.withColumn("absorbed", hospital_effect)
        .groupBy(*CASE)
        .agg(
            expr("sum(n) AS size"),
            expr(f"sum(n * ({value_col} - absorbed)) AS image"),
            *(expr(f"first({name}) AS {name}") for name in passthrough_cols),
        )
    )

"""Single-pass estimates over usable bills, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, when

from wardsight.functions.draws import DEFAULT_SEED, uniform
from wardsight.operators.bills import REGION_MONTH, REGION_YEAR, year_month_column
from wardsight.operators.moments import mean_of, moments, stddev_of
from wardsight.workspace import checkpoint


def approximate_quantiles(
    bills: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate amount percentiles per region and year, with rank error at most ``n / accuracy``."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        bills.groupBy(*REGION_YEAR)
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"percentile_approx(amount, array({fractions_sql}), {accuracy}) AS amount_estimate"
            ),
        )
        .withColumn("percent_level", lit(list(percentiles)))
        .select(
            *REGION_YEAR,
            "n_rows",
            inline(arrays_zip("percent_level", "amount_estimate")),
        )
        .select(*REGION_YEAR, "percent_level", "n_rows", "amount_estimate")
    )


def approximate_distinct_counts(bills: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimate distinct patients and hospitals per region and month, per region, and overall.

    The coarser grains merge the monthly HyperLogLog sketches. The default sketch size gives a
    standard error of 0.8%.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        hash_sql = f"if({col_name} IS NULL, NULL, xxhash64({col_name}))"
        return expr(f"hll_sketch_agg({hash_sql}, {log_registers}) AS {col_name}")

    monthly = checkpoint(
        bills.groupBy(*REGION_MONTH)
        .agg(
            expr("count(*) AS n_rows"),
            build_sketch("patient_id"),
            build_sketch("hospital"),
        )
        .withColumn("year_month", year_month_column())
    )

    def roll_up(grain: str, *keys: str) -> DataFrame:
        merged = monthly.groupBy(*keys).agg(
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr(
                "hll_sketch_estimate(hll_union_agg(patient_id, true)) AS patients_estimate"
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(hospital, true)) AS hospitals_estimate"
            ),
        )
        key_exprs = (
            key if key in keys else f"'ALL' AS {key}"
            for key in ("region", "year_month")
        )
        return merged.selectExpr(
            f"'{grain}' AS grain", *key_exprs, *merged.columns[len(keys) :]
        )

    monthly_counts = roll_up("month", "region", "year_month")
    return monthly_counts.union(roll_up("region", "region")).union(roll_up("total"))


def estimate_baseline(
    bills: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the monthly baseline from a reproducible random sample. Row counts are exact."""
    return (
        bills.withColumn(
            "drawn", when(uniform(seed, "row_id") < fraction, col("amount"))
        )
        .groupBy(*REGION_MONTH)
        .agg(expr("count(*) AS n_rows"), moments("drawn").alias("moments"))
        .select(
            "region",
            year_month_column(),
            "n_rows",
            expr("moments.n AS n_sampled"),
            mean_of("moments").alias("mean_estimate"),
            stddev_of("moments").alias("stddev_estimate"),
        )
    )

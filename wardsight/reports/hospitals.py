"""Hospital-level anomaly reports. ``scored`` is the output of ``score_bills``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardsight.functions.dates import month_index, year_month
from wardsight.operators.bills import REGION_MONTH
from wardsight.operators.detection import DEFAULT_THRESHOLD, count_anomalies
from wardsight.operators.joins import join_lookup
from wardsight.reports.anomalies import count_rows_and_anomalies
from wardsight.workspace import checkpoint


def compute_anomaly_excess(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, suspect_score: float = 3.0
) -> DataFrame:
    """Compare each hospital's count of high bills with that expected for its regions and months.

    ``excess_score`` is the excess in standard deviations, assuming each bill is independently high
    with probability equal to the rate of high bills in its region and month.
    """
    bills = scored.withColumn("is_high", col("z_score") >= threshold)
    high_rates = bills.groupBy(*REGION_MONTH).agg(
        expr("count_if(is_high) / count(*) AS chance")
    )
    excess_score = expr("round(try_divide(n_high - expected_high, sqrt(variance)), 6)")
    return (
        join_lookup(bills.filter("hospital IS NOT NULL"), high_rates, REGION_MONTH)
        .groupBy("hospital")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(is_high) AS n_high"),
            expr("sum(chance) AS expected_high"),
            expr("sum(chance * (1 - chance)) AS variance"),
            expr("sum(if(is_high, amount - mean, 0D)) AS excess_amount"),
        )
        .withColumn("excess_score", excess_score)
        .selectExpr(
            "* EXCEPT (variance, excess_amount)",
            f"coalesce(excess_score >= {suspect_score}D, false) AS is_suspect",
            "excess_amount",
        )
    )


def find_anomaly_streaks(
    scored: DataFrame, min_rate: float = 0.1, min_months: int = 3
) -> DataFrame:
    """Find consecutive calendar months where a hospital's anomaly rate is at least ``min_rate``."""
    monthly = count_rows_and_anomalies(
        scored.filter("hospital IS NOT NULL"), "hospital", "month"
    )
    # Gaps and islands: the month index minus the row number is constant within a run.
    run_id = month_index("month") - expr(
        "row_number() OVER (PARTITION BY hospital ORDER BY month)"
    )
    return (
        monthly.filter(f"anomaly_count / n_rows >= {min_rate}D")
        .withColumn("run", run_id)
        .groupBy("hospital", "run")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("int(count(*)) AS n_months"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(anomaly_count) AS anomaly_count"),
        )
        .filter(f"n_months >= {min_months}")
        .withColumns({name: year_month(name) for name in ("first_month", "last_month")})
        .drop("run")
    )


def find_heavy_hitter_hospitals(
    scored: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find hospitals with at least ``min_share`` of their region's total, ``region_anomalies``.

    Only flagged bills are counted, with map-side partial aggregation, so exact counts are about
    as cheap as a sketch.
    """
    hospital_bills = scored.filter("hospital IS NOT NULL")
    counts = checkpoint(count_anomalies(hospital_bills, by=("region", "hospital")))
    totals = counts.groupBy("region").agg(
        expr("sum(anomaly_count) AS region_anomalies")
    )
    counts_with_totals = join_lookup(counts, totals, ["region"])
    return counts_with_totals.filter(
        f"anomaly_count / region_anomalies >= {min_share}D"
    )

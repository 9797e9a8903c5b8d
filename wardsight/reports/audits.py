"""Audit work lists, and threshold tuning based on auditor verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline

from wardsight.functions.draws import DEFAULT_SEED, uniform
from wardsight.operators.bills import (
    REGION_MONTH,
    get_latest_deliveries,
    filter_usable_bills,
    get_latest_verdicts,
)
from wardsight.operators.detection import compute_baseline, label
from wardsight.operators.joins import join_lookup
from wardsight.operators.ranking import top_n_per_group
from wardsight.workspace import create_snapshot

CANDIDATE_THRESHOLDS = tuple(quarters / 4 for quarters in range(1, 17))


def get_top_anomalies(scored: DataFrame, per_region: int = 20) -> DataFrame:
    """Return each region's top anomalies by absolute z-score, ranked in ``rank_no``."""
    order_by = [desc(F.abs("z_score")), "row_id"]
    return top_n_per_group(
        scored.filter("is_anomaly"), ["region"], order_by, per_region, "rank_no"
    )


def draw_audit_sample(
    scored: DataFrame,
    per_stratum: int = 25,
    seed: int = DEFAULT_SEED,
    margin: float = 8.0,
) -> DataFrame:
    """Draw a reproducible random sample of bills, stratified by region and anomaly flag.

    The bills with the lowest random keys are selected, and ``weight`` is the number of bills each
    one represents. To limit sorting, each stratum is prefiltered to about ``margin`` times the
    sample size. In the very unlikely case that too few bills remain, sampling is retried with a
    larger margin, so the margin does not affect the result.
    """
    strata = ["region", "is_anomaly"]
    sample_size_sql = f"least(stratum_rows, {per_stratum})"
    stratum_sizes = create_snapshot(
        scored.groupBy(*strata).agg(expr("count(*) AS stratum_rows")),
        due=expr(f"coalesce(sum({sample_size_sql}), 0)"),
    )
    rows = join_lookup(scored.select(*strata, "row_id"), stratum_sizes, strata)
    random_key = uniform(seed, "row_id")
    while True:
        candidates = rows.filter(
            random_key * col("stratum_rows") < margin * per_stratum
        )
        order_by = [random_key, "row_id"]
        sample = create_snapshot(
            top_n_per_group(candidates, strata, order_by, per_stratum, "draw_no")
        )
        if sample.n_rows == stratum_sizes.measures["due"]:
            weight_sql = f"stratum_rows / {sample_size_sql} AS weight"
            return sample.rows.selectExpr(
                *strata, "draw_no", "row_id", "stratum_rows", weight_sql
            )
        margin *= 4


def tune_threshold(
    billings: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Evaluate how well each threshold detects the bills that auditors judged improper.

    ``is_best`` marks the highest ``f1``. Ties go to the threshold that flags the fewest bills.
    """
    baseline = compute_baseline(filter_usable_bills(billings), REGION_MONTH)
    reviewed = join_lookup(billings, get_latest_verdicts(reviews), ["bill_id"])
    bills = get_latest_deliveries(
        reviewed, "region", "admission_date", "amount", "is_improper"
    )
    labeled = label(filter_usable_bills(bills), baseline, REGION_MONTH)

    def build_metrics_sql(threshold: float) -> str:
        flagged = f"(stddev = 0 OR abs(z_score) >= {threshold}D)"
        tp = f"count_if({flagged} AND is_improper)"
        fp = f"count_if({flagged} AND NOT is_improper)"
        fn = f"count_if(is_improper) - {tp}"
        f1 = f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0D)"
        return f"""struct({f1} AS f1, {threshold}D AS threshold, {tp} AS true_positives,
                          {fp} AS false_positives, {fn} AS false_negatives)"""

    metrics = labeled.agg(
        expr(f"array({', '.join(map(build_metrics_sql, thresholds))}) AS outcomes")
    )
    return metrics.select("*", inline("outcomes")).selectExpr(
        "threshold",
        "true_positives",
        "false_positives",
        "false_negatives",
        "f1",
        "threshold = array_max(outcomes).threshold AS is_best",
    )

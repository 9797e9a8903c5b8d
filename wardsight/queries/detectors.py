"""Anomaly detectors and outlier-robust baselines for the typed billings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators import clipping, detectors, robust
from wardsight.operators.bills import find_double_billings, year_month_column
from wardsight.plans.publishing import publish_labels
from wardsight.queries import sql
from wardsight.queries.inputs import read_usable_bills
from wardsight.sources.tables import read_table, table_path
from wardsight.workspace import new_checkpoint_path


def score_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bill against its region-month baseline and write it with all input columns."""
    labels = publish_labels(
        spark, table_path(data_dir, "billings"), new_checkpoint_path(spark, "labels")
    )
    return labels.select(
        "row_id", "region", "year_month", "amount", "z_score", "is_anomaly"
    )


BILL_LABELS_SQL = f"""
SELECT row_id, region, year_month, amount, z_score, is_anomaly FROM {sql.SCORED_BILLS}
"""


def fallback_baseline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bills by hospital-month, falling back to region-month, then region, for small samples."""
    labels = detectors.label_with_fallback(read_usable_bills(spark, data_dir))
    return labels.select(
        "row_id", "baseline_level", "n_baseline", "z_score", "is_anomaly"
    )


FALLBACK_LABELS_SQL = f"""
WITH memberships AS (
    SELECT row_id, amount, region, level, if(level = 1, hospital, '') AS hospital,
           if(level < 3, year_month, '') AS year_month
    FROM (SELECT *, unnest([1, 2, 3]) AS level FROM {sql.USABLE_BILLS})
), baselines AS (
    SELECT level, region, hospital, year_month, count(*) AS n_baseline, {sql.STATISTICS}
    FROM memberships GROUP BY ALL
)
SELECT row_id, ['hospital_month', 'region_month', 'region'][level] AS baseline_level, n_baseline,
       {sql.LABEL}
FROM memberships JOIN baselines USING (level, region, hospital, year_month)
WHERE n_baseline >= 30 OR level = 3 QUALIFY level = min(level) OVER (PARTITION BY row_id)
"""


def case_mix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bills against case-mix peers, so that an expensive condition alone is not flagged."""
    labels = detectors.label_by_case_mix(read_usable_bills(spark, data_dir))
    return labels.selectExpr(
        "row_id", "n_baseline AS n_peers", "z_score", "is_anomaly", "monthly_anomaly"
    )


CASE_MIX_LABELS_SQL = f"""
WITH bills AS (
    SELECT row_id, amount, is_anomaly AS monthly_anomaly, dense_rank() OVER (
               ORDER BY region, admission_year, medical_condition, admission_type) AS kind
    FROM {sql.SCORED_BILLS}
), peers AS (SELECT kind, count(*) AS n_peers, {sql.STATISTICS} FROM bills GROUP BY ALL)
SELECT row_id, n_peers, {sql.LABEL}, monthly_anomaly FROM bills JOIN peers USING (kind)
"""


def leave_one_out_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bills using leave-one-out statistics, so an outlier cannot inflate its own baseline."""
    labels = detectors.label_leave_one_out(read_usable_bills(spark, data_dir))
    return labels.selectExpr(
        "row_id", "n_baseline AS n_others", "z_score", "is_anomaly"
    )


LEAVE_ONE_OUT_LABELS_SQL = f"""
SELECT row_id, n AS n_others, {sql.LABEL}
FROM {sql.with_peer_statistics("peer.month_no = own.month_no AND peer.row_id <> own.row_id", at_least=2)}
"""


def trailing_baseline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bills against the previous 12 months, so scoring can start on a month's first day."""
    labels = detectors.label_by_trailing_window(read_usable_bills(spark, data_dir))
    return labels.select("row_id", "n_baseline", "z_score", "is_anomaly")


TRAILING_LABELS_SQL = f"""
WITH bills AS {sql.USABLE_BILLS}, pooled AS (
    SELECT own.region, own.month_no, count(*) AS n, {sql.STATISTICS}
    FROM (SELECT DISTINCT region, month_no FROM bills) AS own JOIN bills AS peer USING (region)
    WHERE own.month_no - peer.month_no BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT row_id, coalesce(n, 0) AS n_baseline, {sql.LABEL}
FROM bills LEFT JOIN pooled USING (region, month_no)
"""


def median_deviation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bills by the median and median absolute deviation (MAD) of their region and month."""
    labels = robust.label_by_median_deviation(read_usable_bills(spark, data_dir))
    return labels.select("row_id", "median_amount", "mad", "robust_z", "is_anomaly")


MEDIAN_DEVIATION_LABELS_SQL = f"""
SELECT row_id, median_amount, mad,
       if(mad = 0, 0, 0.6745 * (amount - median_amount) / mad) AS robust_z,
       mad = 0 OR abs(robust_z) >= 3.5 AS is_anomaly
FROM (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY region, month_no) AS mad
    FROM (SELECT *, median(amount) OVER (PARTITION BY region, month_no) AS median_amount
          FROM {sql.USABLE_BILLS}))
"""


def quartile_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills outside the 1.5 * IQR (Tukey) fences for their region and month."""
    outliers = robust.find_iqr_outliers(read_usable_bills(spark, data_dir))
    return outliers.select(
        "row_id",
        "region",
        year_month_column(),
        "amount",
        "lower_fence",
        "upper_fence",
        "side",
    )


FENCE_OUTLIERS_SQL = f"""
SELECT row_id, region, year_month, amount,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
       if(amount < lower_fence, 'low', 'high') AS side
FROM (SELECT *, quantile_cont(amount, [0.25, 0.75]) OVER (PARTITION BY region, month_no) AS q
      FROM {sql.USABLE_BILLS})
WHERE amount < lower_fence OR amount > upper_fence
"""


def amount_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each amount within its region and flag the top 1%."""
    ranks = robust.with_percentile_ranks(read_usable_bills(spark, data_dir))
    return ranks.select(
        "row_id", "region", "n_higher", "percentile_rank", "in_top_percent"
    )


PERCENTILE_RANKS_SQL = f"""
SELECT row_id, region, n_higher, (n - n_higher) / n AS percentile_rank,
       100 * n_higher < n AS in_top_percent
FROM (SELECT *, rank() OVER (PARTITION BY region ORDER BY amount DESC) - 1 AS n_higher,
             count(*) OVER (PARTITION BY region) AS n
      FROM {sql.USABLE_BILLS})
"""


def stay_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills that are joint outliers in amount and length of stay by Mahalanobis distance."""
    outliers = detectors.find_stay_amount_outliers(read_usable_bills(spark, data_dir))
    return outliers.select("row_id", "amount", "nights", "distance_squared")


STAY_AMOUNT_OUTLIERS_SQL = f"""
WITH points AS (
    SELECT *, (discharge_date - admission_date)::INT AS nights, ln(amount) AS x, ln(1 + nights) AS y
    FROM {sql.USABLE_BILLS} WHERE amount > 0 AND discharge_date >= admission_date
), centred AS (
    SELECT *, count(*) OVER peers AS n, x - avg(x) OVER peers AS dx, y - avg(y) OVER peers AS dy,
           var_pop(x) OVER peers AS xx, var_pop(y) OVER peers AS yy,
           covar_pop(x, y) OVER peers AS xy
    FROM points WINDOW peers AS (PARTITION BY region, medical_condition)
)
SELECT row_id, amount, nights,
       (yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / (xx * yy - xy * xy) AS distance_squared
FROM centred WHERE n >= 10 AND xx * yy - xy * xy >= 1e-9 AND distance_squared >= 9.21
"""


def double_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills matching an earlier bill's patient, hospital and amount within three days."""
    return find_double_billings(read_table(spark, data_dir, "billings"))


DOUBLE_BILLINGS_SQL = f"""
SELECT bill_id, lag(bill_id) OVER stays AS earlier_bill_id, patient_id, hospital, amount,
       (admission_date - lag(admission_date) OVER stays)::INT AS days_apart
FROM {sql.LATEST_DELIVERIES}
WHERE patient_id IS NOT NULL AND hospital IS NOT NULL AND admission_date IS NOT NULL
  AND isfinite(amount) AND amount > 0
WINDOW stays AS (PARTITION BY patient_id, hospital, amount ORDER BY admission_date, bill_id)
QUALIFY days_apart <= 3
"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly baselines, removing outliers by iterative sigma clipping."""
    baseline = clipping.compute_sigma_clipped_baseline(
        read_usable_bills(spark, data_dir)
    )
    return baseline.select(
        "region", year_month_column(), "n_rows", "n_kept", "n_rounds", "mean", "stddev"
    )


def huber_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly baselines with the Huber estimator, which bounds the influence of outliers."""
    baseline = robust.compute_huber_baseline(read_usable_bills(spark, data_dir))
    return baseline.select("region", year_month_column(), "n_rows", "centre", "spread")

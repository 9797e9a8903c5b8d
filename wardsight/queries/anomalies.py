"""Anomaly reports: trends over time, hospital breakdowns and audit support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.bills import year_month_column
from wardsight.plans.publishing import publish_dashboard
from wardsight.queries import sql
from wardsight.queries.detectors import FENCE_OUTLIERS_SQL, MEDIAN_DEVIATION_LABELS_SQL
from wardsight.queries.inputs import read_scored_bills, read_usable_bills
from wardsight.reports import anomalies, audits, hospitals
from wardsight.sources.tables import read_table, table_path
from wardsight.workspace import new_checkpoint_path


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per region at several thresholds to estimate the audit workload."""
    return anomalies.sweep_thresholds(read_scored_bills(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT region, threshold, count(*) AS n_rows, count(*) FILTER (stddev = 0) AS n_zero_spread,
       count(*) FILTER (z_score >= threshold) AS n_high,
       count(*) FILTER (z_score <= -threshold) AS n_low,
       (n_zero_spread + n_high + n_low) / n_rows AS anomaly_rate
FROM (SELECT *, unnest([1.5, 2, 2.5, 3, 3.5, 4]::DOUBLE[]) AS threshold FROM {sql.SCORED_BILLS})
GROUP BY region, threshold
"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agreement among the z-score, MAD and IQR detectors by bill count and amount."""
    return anomalies.compare_detectors(read_usable_bills(spark, data_dir))


DETECTOR_AGREEMENT_SQL = f"""
SELECT region, z.is_anomaly AS by_zscore, m.is_anomaly AS by_median,
       row_id IN (SELECT row_id FROM ({FENCE_OUTLIERS_SQL})) AS by_fence,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM {sql.SCORED_BILLS} AS z JOIN ({MEDIAN_DEVIATION_LABELS_SQL}) AS m USING (row_id) GROUP BY 1, 2, 3, 4
"""


def anomaly_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of bill totals over region, year, admission type and insurer."""
    return publish_dashboard(
        spark, table_path(data_dir, "billings"), new_checkpoint_path(spark, "cube")
    )


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(region, admission_year, admission_type, insurer)::INT AS rollup_mask,
       region, admission_year, admission_type, insurer, count(*) AS n_rows,
       sum(amount) AS total_amount, count(*) FILTER (is_anomaly) AS anomaly_count,
       sum(if(is_anomaly, amount, 0)) AS anomaly_amount
FROM {sql.SCORED_BILLS} GROUP BY CUBE (region, admission_year, admission_type, insurer) HAVING n_rows > 0
"""


def monthly_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly anomaly rates per region, with prior-month, prior-year and 3-month rates."""
    return anomalies.compute_monthly_trend(read_scored_bills(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT region, year_month, month_no, count(*) AS n, count(*) FILTER (is_anomaly) AS flagged
    FROM {sql.SCORED_BILLS} GROUP BY region, year_month, month_no
)
SELECT region, m.year_month, m.n AS n_rows, m.flagged AS anomaly_count,
       m.flagged / m.n AS anomaly_rate,
       max(e.flagged / e.n) FILTER (e.month_no = m.month_no - 1) AS previous_month_rate,
       max(e.flagged / e.n) FILTER (e.month_no = m.month_no - 12) AS previous_year_rate,
       sum(e.flagged) FILTER (e.month_no >= m.month_no - 2)
           / sum(e.n) FILTER (e.month_no >= m.month_no - 2) AS three_month_rate,
       sum(e.flagged)::BIGINT AS anomalies_to_date
FROM months AS m JOIN months AS e USING (region) WHERE e.month_no <= m.month_no GROUP BY 1, 2, 3, 4
"""


def resend_effect_on_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's anomaly count before and after deduplicating resubmitted bills."""
    return anomalies.compute_duplicate_impact(read_table(spark, data_dir, "billings"))


RESEND_EFFECT_SQL = f"""
WITH kept AS (FROM {sql.LATEST_DELIVERIES} UNION ALL FROM billings WHERE bill_id IS NULL)
SELECT a.region, count(*) AS rows_all, count(*) FILTER (a.is_anomaly) AS anomalies_all,
       count(k.row_id) AS rows_kept, count(*) FILTER (k.is_anomaly) AS anomalies_kept
FROM {sql.SCORED_BILLS} AS a LEFT JOIN {sql.scored_bills("kept")} AS k USING (row_id) GROUP BY ALL
"""


def hospital_anomaly_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hospital by its observed versus expected count of anomalously high bills."""
    return hospitals.compute_anomaly_excess(read_scored_bills(spark, data_dir))


ANOMALY_EXCESS_SQL = f"""
SELECT hospital, count(*) AS n_rows, count(*) FILTER (z_score >= 2) AS n_high,
       sum(p) AS expected_high,
       round((n_high - expected_high) / sqrt(nullif(sum(p * (1 - p)), 0)), 6) + 0 AS excess_score,
       coalesce(excess_score >= 3, false) AS is_suspect,
       sum(if(z_score >= 2, amount - mean, 0)) AS excess_amount
FROM (SELECT *, avg((z_score >= 2)::INT) OVER (PARTITION BY region, month_no) AS p
      FROM {sql.SCORED_BILLS})
WHERE hospital IS NOT NULL GROUP BY hospital
"""


def hospital_anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more months in which a hospital's anomaly rate was at least 10%."""
    return hospitals.find_anomaly_streaks(read_scored_bills(spark, data_dir))


ANOMALY_STREAKS_SQL = f"""
WITH marked AS (
    SELECT hospital, year_month, count(*) AS bills, count(*) FILTER (is_anomaly) AS flagged,
           month_no - row_number() OVER (PARTITION BY hospital ORDER BY month_no) AS run
    FROM {sql.SCORED_BILLS} WHERE hospital IS NOT NULL
    GROUP BY hospital, year_month, month_no HAVING 10 * flagged >= bills
)
SELECT hospital, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*)::INT AS n_months, sum(bills)::BIGINT AS n_rows,
       sum(flagged)::BIGINT AS anomaly_count
FROM marked GROUP BY hospital, run HAVING n_months >= 3
"""


def top_anomalies_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top 20 anomalies by absolute z-score, to prioritize audits."""
    return audits.get_top_anomalies(read_scored_bills(spark, data_dir)).select(
        "region",
        "rank_no",
        "row_id",
        "bill_id",
        "hospital",
        year_month_column(),
        "amount",
        "z_score",
    )


TOP_ANOMALIES_SQL = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY abs(z_score) DESC, row_id)::INT AS rank_no,
       row_id, bill_id, hospital, year_month, amount, z_score
FROM {sql.SCORED_BILLS} WHERE is_anomaly QUALIFY rank_no <= 20
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 flagged and 25 unflagged bills per region to measure false positives and negatives."""
    return audits.draw_audit_sample(read_scored_bills(spark, data_dir))


def tune_threshold_on_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate thresholds against audit verdicts and mark the best by F1 score."""
    reviews = read_table(spark, data_dir, "audit_reviews")
    return audits.tune_threshold(read_table(spark, data_dir, "billings"), reviews)


THRESHOLD_SCORES_SQL = f"""
WITH verdicts AS (
    SELECT bill_id, first(is_improper ORDER BY reviewed_on DESC, is_improper DESC) AS improper
    FROM audit_reviews WHERE is_improper IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT improper, if(stddev = 0, 'Infinity', abs(z_score)) AS score
    FROM {sql.SCORED_BILLS} SEMI JOIN {sql.LATEST_DELIVERIES} USING (row_id) JOIN verdicts USING (bill_id)
), outcomes AS (
    SELECT threshold,
           (SELECT count(*) FROM judged WHERE score >= threshold AND improper) AS true_positives,
           (SELECT count(*) FROM judged WHERE score >= threshold AND NOT improper)
               AS false_positives,
           (SELECT count(*) FROM judged WHERE score < threshold AND improper) AS false_negatives
    FROM (SELECT range / 4 AS threshold FROM range(1, 17))
)
SELECT *, 2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
           AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM outcomes
"""

"""Queries that parse and profile the text inputs and report dropped or mislabelled lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardsight.operators import detection, parsing, quality
from wardsight.plans.phases import build_baseline
from wardsight.plans.publishing import quarantine
from wardsight.plans.recovery import recover_lines
from wardsight.queries import sql
from wardsight.reports.charts import find_inconsistent_flags
from wardsight.sources.readers import read_baseline
from wardsight.sources.tables import read_table, table_path
from wardsight.workspace import new_checkpoint_path


def parse_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the region, month and amount from each valid history line."""
    transactions = parsing.parse_transactions(
        read_table(spark, data_dir, "history_lines")
    )
    return transactions.select("line_no", "region", "year_month", "amount")


TRANSACTIONS_SQL = f"SELECT line_no, region, year_month, amount FROM {sql.valid_lines('history_lines')}"


def load_stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained baseline, keeping the latest revision per region and month."""
    return read_baseline(spark, table_path(data_dir, "baseline_lines"))


STORED_BASELINE_SQL = f"SELECT * FROM {sql.STORED_BASELINE}"


def parse_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label archive into typed rows."""
    return parsing.parse_labels(read_table(spark, data_dir, "label_lines"))


STORED_LABELS_SQL = f"SELECT * FROM {sql.STORED_LABELS}"


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each phase's rejected raw lines with their rejection reason for later repair."""
    quarantine_dir = new_checkpoint_path(spark, "quarantine")
    tables_by_phase = {
        quality.BASELINE_PHASE: "history_lines",
        quality.LABEL_PHASE: "incoming_lines",
        quality.COUNT_PHASE: "label_lines",
    }
    quarantined_by_phase = {
        phase: quarantine(
            spark, phase, table_path(data_dir, table), f"{quarantine_dir}/{phase}"
        )
        for phase, table in tables_by_phase.items()
    }
    return _union_with_source(quarantined_by_phase, "phase")


REJECTED_LINES_SQL = f"""
SELECT 'PHASE1' AS phase, line_no, line AS raw_line, reason
FROM {sql.checked_lines("history_lines")} WHERE reason IS NOT NULL
UNION ALL
SELECT 'PHASE2', line_no, line, reason FROM {sql.checked_lines("incoming_lines")} WHERE reason IS NOT NULL
UNION ALL
SELECT 'PHASE3', line_no, line, 'MALFORMED_LINE' FROM {sql.SHORT_LABEL_LINES}
"""


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and label rejected history lines whose region or amount can be recovered."""
    history_path = table_path(data_dir, "history_lines")
    recovery_dir = new_checkpoint_path(spark, "recovery")
    build_baseline(spark, history_path, f"{recovery_dir}/baseline")
    lines = recover_lines(
        spark, history_path, f"{recovery_dir}/baseline", f"{recovery_dir}/repaired"
    )
    result_columns = "is_repaired", "region", "year_month", "amount", "is_anomaly"
    return lines.select("line_no", "reason", *result_columns)


def phase_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phase's data quality counters without writing any output."""
    history = parsing.check_transactions(read_table(spark, data_dir, "history_lines"))
    incoming = parsing.check_transactions(read_table(spark, data_dir, "incoming_lines"))
    labels = parsing.check_labels(read_table(spark, data_dir, "label_lines"))
    baseline = detection.compute_baseline(parsing.filter_accepted(history))
    scored = detection.label(incoming, baseline, keep_unmatched=True)
    return (
        quality.compute_quality_counters(history, quality.BASELINE_PHASE)
        .union(quality.compute_quality_counters(scored, quality.LABEL_PHASE))
        .union(quality.compute_quality_counters(labels, quality.COUNT_PHASE))
    )


QUALITY_COUNTERS_SQL = f"""
WITH outcomes AS (
    SELECT 'PHASE1' AS phase, reason AS outcome FROM {sql.checked_lines("history_lines")}
    UNION ALL
    SELECT 'PHASE2', CASE WHEN reason IS NOT NULL THEN reason
                          WHEN stddev IS NULL THEN 'NO_BASELINE_FOUND'
                          WHEN stddev = 0 THEN 'ZERO_STD_DEV'
                          WHEN abs(amount - mean) / stddev >= 2 THEN 'ANOMALIES' END
    FROM {sql.checked_lines("incoming_lines")} LEFT JOIN {sql.HISTORY_BASELINE} USING (region, year_month)
    UNION ALL
    SELECT 'PHASE3', if(f IS NULL, NULL, 'MALFORMED_LINE')
    FROM label_lines LEFT JOIN {sql.SHORT_LABEL_LINES} USING (line_no)
), counters AS (
    SELECT phase, unnest(['TOTAL_LINES', 'MALFORMED_LINE', 'INVALID_FIELDS',
                          'INVALID_BILLING_AMOUNT', 'NO_BASELINE_FOUND', 'ZERO_STD_DEV',
                          'ANOMALIES'][1:n]) AS counter
    FROM (VALUES ('PHASE1', 4), ('PHASE2', 7), ('PHASE3', 2)) AS phases(phase, n)
)
SELECT phase, counter,
       count(o.phase) FILTER (counter = 'TOTAL_LINES' OR counter = outcome) AS n_lines
FROM counters LEFT JOIN outcomes AS o USING (phase) GROUP BY ALL
"""


def lines_without_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid incoming lines left unscored because the manual baseline has no matching row."""
    incoming = parsing.parse_transactions(read_table(spark, data_dir, "incoming_lines"))
    unmatched = detection.without_baseline(
        incoming, load_stored_baseline(spark, data_dir)
    )
    return unmatched.select("line_no", "region", "year_month", "amount", "region_known")


LINES_WITHOUT_BASELINE_SQL = f"""
WITH stored AS {sql.STORED_BASELINE}
SELECT line_no, region, year_month, amount, region IN (SELECT region FROM stored) AS region_known
FROM {sql.valid_lines("incoming_lines")} ANTI JOIN stored USING (region, year_month)
"""


def zero_spread_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List historical region-months where a zero standard deviation flags every line."""
    baseline = detection.compute_baseline(parse_transaction_lines(spark, data_dir))
    return detection.find_zero_spread_groups(baseline)


ZERO_SPREAD_GROUPS_SQL = f"""
SELECT region, year_month, n AS n_lines, mean, if(n = 1, 'single_line', 'equal_amounts') AS cause
FROM {sql.HISTORY_BASELINE} WHERE stddev = 0
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the label archive and the raw admissions."""
    labels = parse_label_lines(spark, data_dir).drop("line_no", "month_start")
    admissions = read_table(spark, data_dir, "admissions")
    profiles = {
        "labels": quality.profile(labels),
        "admissions": quality.profile(admissions),
    }
    return _union_with_source(profiles, "dataset")


COLUMN_PROFILE_SQL = f"""
WITH label_counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (line_no, month_start)))
    FROM {sql.STORED_LABELS}
), admission_counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM admissions)
SELECT 'labels' AS dataset, name AS column_name,
       CASE WHEN name IN ('amount', 'z_score') THEN 'double'
            WHEN name = 'is_anomaly' THEN 'boolean' ELSE 'string' END AS data_type,
       value AS n_non_null, n_rows
FROM (UNPIVOT label_counts ON COLUMNS(* EXCLUDE (n_rows)))
UNION ALL
SELECT 'admissions', name, 'string', value, n_rows
FROM (UNPIVOT admission_counts ON COLUMNS(* EXCLUDE (n_rows)))
"""


def audit_label_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived labels whose anomaly flag is inconsistent with their z-score."""
    findings = find_inconsistent_flags(parse_label_lines(spark, data_dir))
    return findings.select("line_no", "region", "year_month", "z_score", "finding")


CONTRADICTED_FLAGS_SQL = f"""
SELECT line_no, region, year_month, z_score, if(is_anomaly, 'unfounded', 'missed') AS finding
FROM {sql.STORED_LABELS} WHERE if(is_anomaly, z_score <> 0 AND abs(z_score) < 2, abs(z_score) > 2)
"""


def _union_with_source(
    dfs_by_source: dict[str, DataFrame], source_column: str
) -> DataFrame:
    """Union the DataFrames, tagging each row with its source name in a leading column."""
    tagged_dfs = (
        df.select(lit(name).alias(source_column), "*")
        for name, df in dfs_by_source.items()
    )
    return reduce(DataFrame.union, tagged_dfs)

"""Reports on regional billing amounts, healthcare utilization and their changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.queries import sql
from wardsight.queries.inputs import read_scored_bills, read_usable_bills
from wardsight.reports import distributions, feed, permutation, regions
from wardsight.sources.tables import read_table


def amount_distribution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and exact quartiles of amounts per region and year."""
    return distributions.compute_amount_distribution(read_usable_bills(spark, data_dir))


AMOUNT_DISTRIBUTION_SQL = f"""
SELECT region, admission_year, count(*) AS n_rows, avg(amount) AS mean_amount,
       min(amount) AS min_amount, quantile_cont(amount, 0.25) AS q1,
       median(amount) AS median_amount, quantile_cont(amount, 0.75) AS q3, max(amount) AS max_amount
FROM {sql.USABLE_BILLS} GROUP BY ALL
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bills and anomalies in amount bins of width 1,000 per region and year."""
    return distributions.compute_amount_histogram(read_scored_bills(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"""
SELECT region, admission_year, floor(amount / 1000) * 1000 + 0 AS band_start, count(*) AS n_rows,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       n_rows / sum(n_rows) OVER (PARTITION BY region, admission_year) AS row_share
FROM {sql.SCORED_BILLS} GROUP BY 1, 2, 3
"""


def yearly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year amount drift (KS distance) per region to detect stale baselines."""
    return distributions.compute_yearly_ks_distance(read_usable_bills(spark, data_dir))


YEARLY_SHIFT_SQL = f"""
WITH sides AS (
    SELECT region, admission_year, amount, 1 AS new, 0 AS old FROM {sql.USABLE_BILLS}
    UNION ALL
    SELECT region, admission_year + 1, amount, 0, 1 FROM {sql.USABLE_BILLS}
), gaps AS (
    SELECT *, abs(sum(new) OVER so_far / sum(new) OVER years
                  - sum(old) OVER so_far / sum(old) OVER years) AS gap
    FROM sides
    WINDOW years AS (PARTITION BY region, admission_year), so_far AS (years ORDER BY amount)
)
SELECT region, admission_year, sum(new)::BIGINT AS n_rows, sum(old)::BIGINT AS n_previous,
       max(gap) AS max_gap
FROM gaps GROUP BY ALL HAVING n_rows > 0 AND n_previous > 0
"""


def condition_outbreak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks with an unusually high patient count for a region and medical condition."""
    return regions.detect_outbreaks(read_table(spark, data_dir, "billings"))


OUTBREAK_SIGNALS_SQL = """
WITH weeks AS (
    SELECT region, medical_condition, date_trunc('week', admission_date)::DATE AS week_start,
           count(DISTINCT patient_id) AS n_patients
    FROM billings
    WHERE region <> '' AND medical_condition IS NOT NULL AND patient_id IS NOT NULL
      AND admission_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(e.n_patients), 0) / 8 FROM weeks AS e
               WHERE e.region = w.region AND e.medical_condition = w.medical_condition
                 AND w.week_start - e.week_start BETWEEN 7 AND 56) AS expected
    FROM weeks AS w WHERE n_patients >= 5 AND week_start - 56 IN (SELECT week_start FROM weeks)
)
SELECT *, (n_patients - expected) / sqrt(greatest(expected, 1)) AS score
FROM compared WHERE score >= 3
"""


def regional_utilization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's per-capita healthcare utilization with the national rate."""
    weights = read_table(spark, data_dir, "region_weights")
    return regions.compute_utilization(read_usable_bills(spark, data_dir), weights)


UTILIZATION_SQL = f"""
WITH bills AS (FROM {sql.USABLE_BILLS} SEMI JOIN region_weights USING (region)),
totals AS (
    SELECT region, admission_year, population, count(DISTINCT patient_id) AS n_patients,
           coalesce(sum(amount), 0) AS total_amount
    FROM (SELECT *, unnest((SELECT list(DISTINCT admission_year) FROM bills)) AS admission_year
          FROM region_weights)
    LEFT JOIN bills USING (region, admission_year) GROUP BY ALL
)
SELECT * EXCLUDE (population), n_patients * 1e5 / nullif(population, 0) AS patients_per_100k,
       total_amount / nullif(population, 0) AS amount_per_head,
       patients_per_100k / nullif(sum(n_patients) OVER years * 1e5
                                  / nullif(sum(population) OVER years, 0), 0) AS use_ratio
FROM totals WINDOW years AS (PARTITION BY admission_year)
"""


def regional_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained shifts in each region's monthly mean amount using CUSUM."""
    return regions.detect_level_shifts(read_usable_bills(spark, data_dir))


LEVEL_SHIFTS_SQL = f"""
WITH RECURSIVE months AS (
    SELECT region, year_month, mean, row_number() OVER (series ORDER BY year_month) AS step,
           if(stddev_pop(mean) OVER series < 1e-6, 0,
              (mean - avg(mean) OVER series) / stddev_pop(mean) OVER series) AS level
    FROM {sql.baseline(sql.USABLE_BILLS)} WINDOW series AS (PARTITION BY region)
), chart AS (
    SELECT DISTINCT region, 0::BIGINT AS step, 0::DOUBLE AS rise_sum, 0::DOUBLE AS fall_sum
    FROM months
    UNION ALL
    SELECT m.region, m.step,
           greatest(if(greatest(rise_sum, fall_sum) > 3, 0, rise_sum) + level - 0.5, 0),
           greatest(if(greatest(rise_sum, fall_sum) > 3, 0, fall_sum) - level - 0.5, 0)
    FROM chart JOIN months AS m ON m.region = chart.region AND m.step = chart.step + 1
)
SELECT region, year_month, mean AS mean_amount, rise_sum, fall_sum,
       CASE WHEN rise_sum > 3 THEN 'rise' WHEN fall_sum > 3 THEN 'fall' ELSE 'none' END AS alarm
FROM months JOIN chart USING (region, step)
"""


def external_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate external factors, such as smog, with mean amounts and anomaly rates."""
    factors = read_table(spark, data_dir, "region_factors")
    return regions.compute_factor_correlations(
        read_scored_bills(spark, data_dir), factors
    )


FACTOR_CORRELATIONS_SQL = f"""
WITH months AS (
    SELECT region, date_trunc('month', admission_date) AS first_day, mean,
           avg(is_anomaly::INT) AS rate
    FROM {sql.SCORED_BILLS} GROUP BY ALL
), matched AS (
    SELECT factor, mean, rate, first(reading ORDER BY valid_from DESC, reading DESC) AS x
    FROM months JOIN region_factors USING (region)
    WHERE valid_from <= first_day AND isfinite(reading)
    GROUP BY region, first_day, factor, mean, rate
)
SELECT factor, count(*) AS n_months,
       if(min(x) < max(x) AND min(mean) < max(mean), corr(x, mean), NULL) AS mean_correlation,
       if(min(x) < max(x) AND min(rate) < max(rate), corr(x, rate), NULL) AS rate_correlation
FROM matched GROUP BY factor
"""


def explain_mean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's monthly change in mean amount into price and case-mix effects."""
    return regions.decompose_mean_changes(read_usable_bills(spark, data_dir))


MEAN_CHANGES_SQL = f"""
WITH bills AS {sql.USABLE_BILLS},
months AS (
    SELECT region, year_month, month_no, count(*) AS n, avg(amount) AS mean FROM bills GROUP BY ALL
), conditions AS (
    SELECT region, month_no, medical_condition, count(*) AS n, avg(amount) AS mean
    FROM bills GROUP BY ALL
), prices AS (
    SELECT c.region, c.month_no, sum(c.n * (c.mean - e.mean)) AS moved
    FROM conditions AS c JOIN conditions AS e ON e.region = c.region AND e.month_no = c.month_no - 1
     AND e.medical_condition IS NOT DISTINCT FROM c.medical_condition
    GROUP BY ALL
), changes AS (
    SELECT m.region, m.year_month, m.mean - e.mean AS change, coalesce(moved, 0) / m.n AS price
    FROM months AS m LEFT JOIN prices USING (region, month_no)
    JOIN months AS e ON e.region = m.region AND e.month_no = m.month_no - 1
)
SELECT region, year_month, round(change::DECIMAL(38, 10), 6)::DOUBLE AS mean_change,
       round(price::DECIMAL(38, 10), 6)::DOUBLE AS price_effect,
       round((change - price)::DECIMAL(38, 10), 6)::DOUBLE AS mix_effect
FROM changes
"""


def regional_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hospital-level permutation test on each region's mean amount and anomaly rate."""
    weights = read_table(spark, data_dir, "region_weights")
    return permutation.run_regional_permutation_test(
        read_scored_bills(spark, data_dir), weights
    )


def unlisted_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecognized region names, the false positives they cause, and their likely match."""
    weights = read_table(spark, data_dir, "region_weights")
    return feed.find_unlisted_regions(read_scored_bills(spark, data_dir), weights)


UNLISTED_REGIONS_SQL = f"""
SELECT region, (SELECT min(w.region) FROM region_weights AS w
                WHERE lower({sql.strip_whitespace("w.region")}) = lower({sql.strip_whitespace("b.region")}))
           AS likely_region,
       count(*) AS n_rows, count(*) FILTER (is_anomaly) AS anomaly_count,
       count(*) FILTER (stddev = 0) AS n_zero_spread
FROM {sql.SCORED_BILLS} AS b ANTI JOIN region_weights USING (region) GROUP BY b.region
"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late bills that month-end close would miss for each candidate grace period."""
    return feed.sweep_grace_periods(read_usable_bills(spark, data_dir))


GRACE_PERIOD_SWEEP_SQL = f"""
WITH options AS (
    SELECT *, received_at >= last_day(admission_date) + 1 + grace_days AS late
    FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90, 180, 365]) AS grace_days FROM {sql.USABLE_BILLS})
)
SELECT region, grace_days, count(*) AS n_rows, count(*) FILTER (late) AS n_late,
       sum(if(late, amount, 0)) AS late_amount, n_late / n_rows AS late_share
FROM options GROUP BY region, grace_days
"""

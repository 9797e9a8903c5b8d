"""Regional changes in utilization and prices that are not visible in individual bills.

Window functions in this module run over weeks, months or the list of regions after aggregation,
so their partitions are bounded by the date range or region count, not by the number of bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    element_at,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    size,
    struct,
    trunc,
    unix_date,
)

from wardsight.functions.dates import month_index
from wardsight.functions.text import is_finite
from wardsight.operators.bills import REGION_MONTH, REGION_YEAR, year_month_column
from wardsight.operators.detection import compute_baseline
from wardsight.operators.joins import join_lookup
from wardsight.reports.anomalies import count_rows_and_anomalies
from wardsight.workspace import checkpoint, create_snapshot


def detect_outbreaks(
    billings: DataFrame,
    lookback_weeks: int = 8,
    min_patients: int = 5,
    min_score: float = 3.0,
) -> DataFrame:
    """Detect weekly spikes in admitted patients per region and medical condition.

    ``score`` is the excess over the lookback mean, in Poisson standard deviations. A week is tested
    only if some region has data for the first week of its lookback window.
    """
    series_keys = ("region", "medical_condition")
    admissions = billings.filter("region <> ''").dropna(
        subset=["medical_condition", "patient_id", "admission_date"]
    )
    counts = checkpoint(
        admissions.groupBy(
            *series_keys, trunc("admission_date", "week").alias("week_start")
        ).agg(F.expr("count(DISTINCT patient_id) AS n_patients"))
    )
    window = Window.partitionBy(*series_keys).orderBy(unix_date("week_start"))
    lookback_total = coalesce(
        F.sum("n_patients").over(window.rangeBetween(-7 * lookback_weeks, -7)), lit(0)
    )
    signals = (
        counts.withColumn("expected", lookback_total / lookback_weeks)
        .withColumn(
            "score", F.expr("(n_patients - expected) / sqrt(greatest(expected, 1D))")
        )
        .filter(f"n_patients >= {min_patients} AND score >= {min_score}D")
    )
    eligible_weeks = counts.selectExpr(
        f"date_add(week_start, {7 * lookback_weeks}) AS week_start"
    ).distinct()
    return join_lookup(signals, eligible_weeks, ["week_start"], "semi")


def compute_utilization(bills: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute per-capita patients and spending for each region in ``weights`` and each billed year.

    ``use_ratio`` is the region's patient rate divided by the rate across all regions.
    """
    totals = create_snapshot(
        join_lookup(bills, weights.select("region"), ["region"], "semi")
        .groupBy(*REGION_YEAR)
        .agg(
            F.expr("count(DISTINCT patient_id) AS n_patients"),
            F.expr("sum(amount) AS total_amount"),
        ),
        years=collect_set("admission_year"),
    )
    years = explode(lit(list(totals.measures["years"])).cast("array<int>"))
    region_years = weights.select("region", "population", years.alias("admission_year"))
    year_window = "OVER (PARTITION BY admission_year)"
    rate = "try_divide(n_patients * 1e5, population)"
    overall_rate = f"try_divide(sum(n_patients) {year_window} * 1e5, sum(double(population)) {year_window})"
    return (
        join_lookup(region_years, totals, REGION_YEAR, "left")
        .fillna(0, ["n_patients", "total_amount"])
        .selectExpr(
            "* EXCEPT (population)",
            f"{rate} AS patients_per_100k",
            "try_divide(total_amount, population) AS amount_per_head",
            f"try_divide({rate}, {overall_rate}) AS use_ratio",
        )
    )


def detect_level_shifts(
    bills: DataFrame, slack: float = 0.5, control_limit: float = 3.0
) -> DataFrame:
    """Compute a two-sided CUSUM chart of each region's standardized monthly means.

    ``rise_sum`` and ``fall_sum`` accumulate deviations beyond ``slack``. When either exceeds
    ``control_limit``, the month raises an ``alarm`` and both reset, so each region's months must
    be processed sequentially.
    """
    region_window = "OVER (PARTITION BY region)"
    standardized_sql = f"""if(stddev_pop(mean) {region_window} < 1e-6, 0D,
                          (mean - avg(mean) {region_window}) / stddev_pop(mean) {region_window})"""
    series = (
        compute_baseline(bills, REGION_MONTH)
        .withColumn("level", F.expr(standardized_sql))
        .groupBy("region")
        .agg(F.expr("sort_array(collect_list(struct(month, mean, level))) AS months"))
    )

    def append_cusum_step(acc: Column, month: Column) -> Column:
        prev = element_at(acc, -1)
        in_control = (
            greatest(prev["rise_sum"], prev["fall_sum"]) <= control_limit
        ).cast("double")
        rise = greatest(
            in_control * prev["rise_sum"] + month["level"] - slack, lit(0.0)
        )
        fall = greatest(
            in_control * prev["fall_sum"] - month["level"] - slack, lit(0.0)
        )
        return array_append(acc, struct(rise.alias("rise_sum"), fall.alias("fall_sum")))

    initial = F.expr(
        "cast(array(struct(0D, 0D)) AS array<struct<rise_sum double, fall_sum double>>)"
    )
    alarm_sql = f"""CASE WHEN sums.rise_sum > {control_limit}D THEN 'rise'
                     WHEN sums.fall_sum > {control_limit}D THEN 'fall' ELSE 'none' END AS alarm"""
    sums = F.slice(aggregate("months", initial, append_cusum_step), 2, size("months"))
    return (
        series.withColumn("sums", sums)
        .select("region", inline(arrays_zip("months", "sums")))
        .selectExpr(
            "region", "months.month", "months.mean AS mean_amount", "sums.*", alarm_sql
        )
        .select(
            "region",
            year_month_column(),
            "mean_amount",
            "rise_sum",
            "fall_sum",
            "alarm",
        )
    )


def compute_factor_correlations(scored: DataFrame, factors: DataFrame) -> DataFrame:
    """Correlate each external factor with the regions' monthly mean amounts and anomaly rates."""
    monthly = create_snapshot(
        count_rows_and_anomalies(scored, *REGION_MONTH, "mean").withColumn(
            "rate", F.expr("anomaly_count / n_rows")
        ),
        first=F.expr("min(unix_date(month))"),
        last=F.expr("max(unix_date(month))"),
    )
    start, end = (
        date_from_unix_date(lit(monthly.measures[key])) for key in ("first", "last")
    )
    matched = join_lookup(
        _get_month_start_readings(factors, start, end), monthly, REGION_MONTH
    )

    def correlate(metric: str) -> Column:
        has_variance = f"min(reading) < max(reading) AND min({metric}) < max({metric})"
        stddev_product = f"stddev_pop(reading) * stddev_pop({metric})"
        pearson = f"try_divide(covar_pop(reading, {metric}), {stddev_product})"
        return F.expr(f"if({has_variance}, {pearson}, NULL) AS {metric}_correlation")

    n_months = F.expr("count(*) AS n_months")
    return matched.groupBy("factor").agg(n_months, correlate("mean"), correlate("rate"))


def _get_month_start_readings(
    factors: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the ``reading`` as of the first day of each month from ``start`` through ``end``."""
    effective_month = F.expr("date_add(last_day(date_sub(valid_from, 1)), 1) AS since")
    next_effective = lead("since").over(
        Window.partitionBy("region", "factor").orderBy("since")
    )
    return (
        factors.dropna(subset=["region", "valid_from"])
        .filter(is_finite("reading"))
        .groupBy("region", "factor", effective_month)
        .agg(F.expr("max(struct(valid_from, reading)).reading AS reading"))
        .withColumn("until", least(add_months(next_effective, -1), end))
        .withColumn("since", greatest("since", start))
        .filter("since <= until")
        .withColumn(
            "step", F.expr("explode(sequence(0, int(months_between(until, since))))")
        )
        .selectExpr("region", "factor", "add_months(since, step) AS month", "reading")
    )


def decompose_mean_changes(bills: DataFrame) -> DataFrame:
    """Decompose monthly changes in a region's mean amount into price and case-mix effects."""

    def with_monthly_change(means: DataFrame, *series_keys: str) -> DataFrame:
        window = Window.partitionBy(*series_keys).orderBy(month_index("month"))
        previous_mean = F.max("mean").over(window.rangeBetween(-1, -1))
        return means.withColumn("change", col("mean") - previous_mean)

    condition_means = bills.groupBy(*REGION_MONTH, "medical_condition").agg(
        F.expr("count(*) AS n"), F.expr("avg(amount) AS mean")
    )
    region_means = (
        with_monthly_change(condition_means, "region", "medical_condition")
        .groupBy(*REGION_MONTH)
        .agg(
            F.expr("sum(n * mean) / sum(n) AS mean"),
            F.expr("coalesce(sum(n * change), 0D) / sum(n) AS prices"),
        )
    )
    changes = with_monthly_change(region_means, "region")
    effects = {
        "mean_change": "change",
        "price_effect": "prices",
        "mix_effect": "change - prices",
    }
    # The inner round removes floating-point noise, so that row order cannot decide rounding ties.
    rounded = (
        F.expr(f"round(round({expr}, 10), 6) AS {name}")
        for name, expr in effects.items()
    )
    return changes.filter("change IS NOT NULL").select(
        "region", year_month_column(), *rounded
    )

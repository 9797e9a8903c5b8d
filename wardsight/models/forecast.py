"""Baseline forecasts for future billing months."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, element_at, exp, expr, lit, month

from wardsight.functions.dates import month_index
from wardsight.operators.bills import REGION_MONTH, year_month_column
from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot, create_snapshot

# Half-lives in months. All history is used, with weights that decay exponentially with age.
_LEVEL_HALF_LIFE = 6
_INDEX_HALF_LIFE = 24
# The trend is near-linear in recent years and damped before, so no date can overflow the index.
_DAMPED_TIME_SQL = "36 * asinh(ahead / 36)"

# Ridge penalties, expressed as pseudo-observations (bills) with no trend and no seasonality.
_TREND_PRIOR = 100_000
_SEASON_PRIOR = 1_000


def forecast_baseline(
    bills: DataFrame, regions: DataFrame, start: date, months: int = 6
) -> DataFrame:
    """Return ``mean_forecast`` and ``stddev_forecast`` per region and month from ``start``'s month.

    Only usable bills from earlier months are read. Trend and seasonality are fitted across all
    regions, since a single region's monthly data is too noisy. Each region has its own level,
    weighted towards recent months, and its own median monthly standard deviation, which is robust
    to a single outlier bill.
    """
    start = start.replace(day=1)
    history = create_snapshot(
        bills.filter(col("admission_date") < start)
        .groupBy(*REGION_MONTH)
        .agg(
            expr("count(*) AS n"),
            expr("avg(amount) AS mean"),
            expr("stddev_pop(amount) AS stddev"),
            expr("count(ln(amount)) AS n_logs"),
            expr("sum(ln(amount)) AS logs"),
        )
        .withColumn("ahead", month_index("month") - (12 * start.year + start.month)),
        latest=expr("max(if(n_logs > 0, ahead, NULL))"),
    )
    price_index = _fit_price_index(history)
    age_sql = "max(ahead) OVER (PARTITION BY region) - ahead"
    region_levels = (
        history.rows.withColumn("index", price_index)
        .withColumn("weight", expr(f"n * pow(0.5, ({age_sql}) / {_LEVEL_HALF_LIFE})"))
        .groupBy("region")
        .agg(
            expr("sum(n) AS n_history"),
            expr("sum(weight * mean / index) / sum(weight) AS level"),
            expr("median(stddev / index) AS spread"),
        )
    )
    forecast_months = regions.selectExpr(
        "region", f"explode(sequence(0, {months - 1})) AS ahead"
    )
    forecast_months = forecast_months.withColumn(
        "month", add_months(lit(start), "ahead")
    )
    return join_lookup(forecast_months, region_levels, ["region"], "left").select(
        "region",
        year_month_column(),
        expr("coalesce(n_history, 0) AS n_history"),
        (col("level") * price_index).alias("mean_forecast"),
        (col("spread") * price_index).alias("stddev_forecast"),
    )


def _fit_price_index(history: Snapshot) -> Column:
    """Fit the shared price index as an expression of ``month`` and ``ahead`` (months from start).

    The model is a ridge regression of the log amount on time and calendar month. The terms of its
    normal equations are summed over all months and collected as one row per calendar month.
    """
    latest_offset = history.measures["latest"]
    if latest_offset is None:
        return lit(1.0)
    decay_sql = f"pow(0.5, ({latest_offset} - ahead) / {_INDEX_HALF_LIFE})"
    terms = "n_logs", "n_logs * time", "n_logs * time * time", "logs", "logs * time"
    totals = (
        history.rows.filter("n_logs > 0")
        .withColumn("time", expr(_DAMPED_TIME_SQL))
        .groupBy(month("month"))
        .agg(*(expr(f"sum({decay_sql} * {term})") for term in terms))
    )
    normal_matrix = np.diag([0.0, _TREND_PRIOR, *[_SEASON_PRIOR] * 12])
    rhs = np.zeros(14)
    for calendar_month, n, sum_t, sum_tt, sum_y, sum_ty in sorted(totals.collect()):
        coef_indices = [0, 1, 1 + calendar_month]
        products = [n, sum_t, n], [sum_t, sum_tt, sum_t], [n, sum_t, n]
        normal_matrix[np.ix_(coef_indices, coef_indices)] += products
        rhs[coef_indices] += sum_y, sum_ty, sum_y
    _, trend, *seasonality = np.linalg.solve(normal_matrix, rhs).tolist()
    return exp(
        expr(_DAMPED_TIME_SQL) * trend + element_at(lit(seasonality), month("month"))
    )

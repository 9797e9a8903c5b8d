"""Z-score anomaly detection: per-group baselines, per-row labels and per-region counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wardsight.functions.text import is_finite, quoted
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import mean_of, moments, stddev_of
from wardsight.workspace import Snapshot, ensure_snapshot

DEFAULT_THRESHOLD = 2.0
BASELINE_KEYS = ("region", "year_month")


def aggregate_moments(
    df: DataFrame, keys: Sequence[str] = BASELINE_KEYS, value_col: str = "amount"
) -> DataFrame:
    """Aggregate finite values into ``moments`` per key. Each task shuffles one row per key."""
    return df.groupBy(*keys).agg(
        moments(f"double({quoted(value_col)})").alias("moments")
    )


def with_statistics(
    moments_df: DataFrame, count_col: str, min_rows: int = 1
) -> DataFrame:
    """Add the row count, named ``count_col``, and the rounded ``mean, stddev`` from ``moments``.

    Both statistics are null for groups with fewer than ``min_rows`` amounts.
    """
    has_min_rows = expr(f"moments.n >= {min_rows}")
    return moments_df.withColumns(
        {
            count_col: col("moments.n"),
            "mean": when(has_min_rows, F.round(mean_of("moments"), 6)),
            "stddev": when(has_min_rows, F.round(stddev_of("moments"), 6)),
        }
    )


def moments_to_baseline(moments_df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Replace ``moments`` with ``n_baseline, mean, stddev``."""
    return with_statistics(moments_df, "n_baseline", min_rows).drop("moments")


def compute_baseline(
    df: DataFrame, keys: Sequence[str] = BASELINE_KEYS, value_col: str = "amount"
) -> DataFrame:
    """Compute the count, mean and population standard deviation per key.

    The statistics are rounded to six decimals to match baseline files, so stored and in-memory
    baselines produce the same labels.
    """
    return moments_to_baseline(aggregate_moments(df, keys, value_col))


def with_labels(
    df: DataFrame,
    value_col: str = "amount",
    threshold: float = DEFAULT_THRESHOLD,
    flag_zero_spread: bool = True,
) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to rows that already have ``mean`` and ``stddev``.

    The test is two-sided and the threshold is inclusive. A zero-variance baseline cannot show that
    a value is normal, so such rows score 0 and are flagged by default. A NaN score is never an
    anomaly, and both columns are null for rows without a baseline.
    """
    z_score = expr(f"if(stddev = 0, 0D, ({quoted(value_col)} - mean) / stddev)")
    meets_threshold = (
        f"NOT isnan(z_score) AND abs(z_score) >= double('{float(threshold)}')"
    )
    is_anomaly = expr(f"if(stddev = 0, {flag_zero_spread}, {meets_threshold})")
    return df.withColumn("z_score", z_score).withColumn("is_anomaly", is_anomaly)


def label(
    df: DataFrame,
    baseline: DataFrame | Snapshot,
    keys: Sequence[str] = BASELINE_KEYS,
    value_col: str = "amount",
    *,
    threshold: float = DEFAULT_THRESHOLD,
    flag_zero_spread: bool = True,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Score a batch or streaming DataFrame against a baseline; see ``with_labels`` for the rule.

    Rows with no matching baseline key are dropped unless ``keep_unmatched`` is set.
    """
    joined = join_lookup(df, baseline, keys, "left" if keep_unmatched else "inner")
    return with_labels(joined, value_col, threshold, flag_zero_spread)


def without_baseline(df: DataFrame, baseline: DataFrame | Snapshot) -> DataFrame:
    """Return the rows ``label`` drops. ``region_known`` is true if only the month is unmatched."""
    baseline = ensure_snapshot(baseline)
    regions = baseline.rows.selectExpr("region", "true AS region_known").distinct()
    unmatched = join_lookup(df, baseline, BASELINE_KEYS, "anti")
    return join_lookup(unmatched, regions, ["region"], "left").fillna(
        {"region_known": False}
    )


def count_anomalies(labels: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Compute ``anomaly_count`` per group. Groups without anomalies are omitted."""
    return (
        labels.filter("is_anomaly").groupBy(*by).agg(expr("count(*) AS anomaly_count"))
    )


def find_zero_spread_groups(baseline: DataFrame) -> DataFrame:
    """Return a computed baseline's zero-variance groups (all rows flagged), with the ``cause``."""
    return baseline.filter("stddev = 0").selectExpr(
        *BASELINE_KEYS,
        "n_baseline AS n_lines",
        "mean",
        "if(n_baseline = 1, 'single_line', 'equal_amounts') AS cause",
    )


def override_baseline(computed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert manual overrides into a baseline, ignoring those with non-finite statistics.

    ``origin`` records each row's source, and ``mean_shift`` is how far an override moved the mean,
    in computed standard deviations.
    """
    valid_overrides = overrides.filter(is_finite("mean") & is_finite("stddev"))
    computed_stats = computed.selectExpr(
        *BASELINE_KEYS, "struct(mean, stddev) AS computed"
    )
    override_stats = valid_overrides.selectExpr(
        *BASELINE_KEYS, "struct(mean, stddev) AS override"
    )
    return computed_stats.join(override_stats, list(BASELINE_KEYS), "full").selectExpr(
        *BASELINE_KEYS,
        "coalesce(override.mean, computed.mean) AS mean",
        "coalesce(override.stddev, computed.stddev) AS stddev",
        """CASE WHEN override IS NULL THEN 'computed'
                WHEN computed IS NULL THEN 'added'
                ELSE 'replaced' END AS origin""",
        "try_divide(override.mean - computed.mean, computed.stddev) AS mean_shift",
    )

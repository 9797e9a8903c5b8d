"""Exact quantiles, ranks and lag values that scale to large or skewed groups.

Spark's ``percentile`` and its ranking windows process each group in a single task. This module
splits a group into histogram bins: value ranges that hold either few rows or a single distinct
value. Bin counts need only partial aggregation and give each bin's starting rank, so no sort has
to cover more than one bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    spark_partition_id,
    struct,
    when,
)

from wardsight.functions.text import quoted
from wardsight.operators.joins import join_lookup
from wardsight.session import get_max_group_rows
from wardsight.workspace import checkpoint, create_snapshot

_BIN_COLUMNS = ("below", "cell_rows", "cell_low", "cell_high", "group_rows")


def log_bin(value_col: str, resolution: int) -> Column:
    """Return a monotonic log-scale bin index, with a relative width of about ``1 / resolution``.

    The full range of doubles maps to at most 1,420 times ``resolution`` bins.
    """
    return expr(
        f"floor(signum({quoted(value_col)}) * log1p(abs({quoted(value_col)})) * {resolution})"
    )


def with_histogram_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_filter: str = "true",
    resolution: int = 16,
    copies: str = "1",
) -> DataFrame:
    """Assign each row to a histogram bin within its group. ``value_col`` must be finite.

    ``below`` counts the group's rows in lower bins and so identifies the bin. ``cell_rows``,
    ``cell_low``, ``cell_high`` and ``group_rows`` describe it. ``bin_filter`` is a SQL predicate on
    these columns; bins that fail it are dropped with their rows and not split further. ``copies``
    is a SQL expression for each row's frequency weight.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    needs_split = f"cell_rows > {max_rows} AND cell_low < cell_high"
    # Bins start on a logarithmic grid of the given resolution. An oversized bin is split into
    # equal-width sub-bins between its min and max, enough that one more pass usually suffices.
    n_sub_bins = f"least(greatest(8 * cell_rows DIV {max_rows}, 256), 65536)"
    sub_bin = f"floor(({quoted(value_col)} - cell_low) / (cell_high - cell_low) * {n_sub_bins})"
    bin_keys = [*keys, "_parent", "_piece"]
    parent_window = Window.partitionBy(*keys, "_parent")
    cumulative_count = F.sum("cell_rows").over(parent_window.orderBy("_piece"))
    position_columns = {
        "below": col("_parent") + cumulative_count - col("cell_rows"),
        "group_rows": coalesce("group_rows", F.sum("cell_rows").over(parent_window)),
    }

    df = df.selectExpr("*", "0L AS _parent", "bigint(NULL) AS group_rows")
    df = df.withColumn("_piece", log_bin(value_col, resolution))
    while True:
        bin_stats = df.groupBy(*bin_keys).agg(
            expr(f"sum({copies}) AS cell_rows"),
            expr(f"min({quoted(value_col)}) AS cell_low"),
            expr(f"max({quoted(value_col)}) AS cell_high"),
            expr("max(group_rows) AS group_rows"),
        )
        bins = create_snapshot(
            bin_stats.withColumns(position_columns).filter(bin_filter),
            crowded=expr(f"count_if({needs_split})"),
        )
        bin_sizes = bins.rows.select(*bin_keys, expr("cell_rows AS n_rows"))
        df = join_lookup(df.drop(*_BIN_COLUMNS), bins, bin_keys, key_sizes=bin_sizes)
        if not bins.measures["crowded"]:
            return df.drop("_parent", "_piece")
        df = df.withColumns(
            {
                "_parent": col("below"),
                "_piece": expr(f"if({needs_split}, {sub_bin}, 0)"),
            }
        )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    resolution: int = 16,
    copies: str = "1",
) -> DataFrame:
    """Return ``n_rows`` and one quantile column per entry in ``levels`` for each group.

    The quantile at level p is the value at position p * (n - 1), interpolated linearly. Only bins
    containing such a position are examined. See ``with_histogram_bins`` for the other arguments.
    """
    positions = {
        name: f"({level}D * (group_rows - 1))" for name, level in levels.items()
    }
    bin_filter = " OR ".join(
        f"(below <= ceil({position}) AND floor({position}) < below + cell_rows)"
        for position in positions.values()
    )
    df = df.select(*keys, value_col, expr(copies).alias("_copies"))
    candidates = with_histogram_bins(
        df, keys, value_col, bin_filter, resolution, "_copies"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "below").orderBy(value_col)
    )
    ranked_values = (
        candidates.groupBy(*keys, "group_rows", "below", value_col)
        .agg(F.sum("_copies").alias("count"))
        .repartition(*keys)
        .withColumn("first_rank", col("below") + cumulative_count - col("count"))
    )

    def interpolate_quantile(position: str) -> Column:
        lower = f"max(if(first_rank <= floor({position}), {quoted(value_col)}, NULL))"
        upper = f"max(if(first_rank <= ceil({position}), {quoted(value_col)}, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")

    quantiles = [
        interpolate_quantile(position).alias(name)
        for name, position in positions.items()
    ]
    return (
        ranked_values.groupBy(*keys, "group_rows")
        .agg(*quantiles)
        .withColumnRenamed("group_rows", "n_rows")
    )


def with_higher_count(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``n_higher``, the number of the group's rows with a larger value, and ``group_rows``."""
    max_rows = get_max_group_rows(df.sparkSession)
    # Salting is safe: an oversized bin holds only ties, which rank first in any partition.
    salt = expr(f"pmod(xxhash64({quoted(id_col)}), ceil(cell_rows / {max_rows}))")
    rank = F.rank().over(
        Window.partitionBy(*keys, "below", salt).orderBy(desc(value_col))
    )
    n_higher = expr("group_rows - below - cell_rows - 1") + rank
    ranked = with_histogram_bins(df, keys, value_col).withColumn("n_higher", n_higher)
    return ranked.select(*df.columns, "n_higher", "group_rows")


def _with_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_slice``.

    Partitions stay balanced even if the leading columns are skewed. The bounds are sampled, so the
    checkpoint is needed for all consumers to see the same partitioning.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number by a unique sort key. Only small inputs use a single partition."""
    snapshot = create_snapshot(df)
    if snapshot.is_small:
        return snapshot.rows.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by))
        )
    partitioned = _with_range_partitions(snapshot.rows, order_by)
    offset_expr = "int(sum(count) OVER (ORDER BY _slice) - count) AS _before"
    offsets = partitioned.groupBy("_slice").count().selectExpr("_slice", offset_expr)
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    numbered = join_lookup(
        partitioned.withColumn(output_col, local_row_number), offsets, ["_slice"]
    )
    return numbered.withColumn(output_col, col(output_col) + col("_before")).drop(
        "_slice", "_before"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns of the preceding row in the group.

    ``order_by`` must be unique within a group. A large group spans several range partitions, so
    its first row in each partition takes the value from the last row of the previous partition.
    """
    group_key = struct(*keys)
    sort_key = struct(*order_by)
    partitioned = _with_range_partitions(df, [*keys, *order_by])
    last_row = F.max(struct(group_key.alias("keys"), sort_key.alias("row"))).alias(
        "_last"
    )
    partition_ends = partitioned.groupBy("_slice").agg(last_row)
    previous_ends = partition_ends.selectExpr(
        "_slice", "lag(_last) OVER (ORDER BY _slice) AS _carried"
    )
    local_lag = lag(sort_key).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    boundary_lag = when(col("_carried.keys") == group_key, col("_carried.row"))
    return (
        join_lookup(
            partitioned.withColumn("previous", local_lag), previous_ends, ["_slice"]
        )
        .withColumn("previous", coalesce("previous", boundary_lag))
        .drop("_slice", "_carried")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within each
    partition before the shuffle. Above that threshold, this function pre-filters explicitly.
    """

    def take_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, spark_partition_id())
    return take_top_n(df, *keys)

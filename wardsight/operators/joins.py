"""Many-to-one lookup joins using a broadcast or a salted sort-merge join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from wardsight.functions.text import quoted
from wardsight.session import get_max_group_rows
from wardsight.workspace import Snapshot, ensure_snapshot

# Key sizes only affect partitioning, so they are estimated from a sample. This is the expected
# number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 256


def broadcast_if_small(table: DataFrame | Snapshot) -> DataFrame:
    """Return the table with a broadcast or sort-merge join hint, based on its measured size.

    This does not handle skew; use ``join_lookup`` if the other side has hot keys.
    """
    table = ensure_snapshot(table)
    return table.rows.hint("broadcast" if table.is_small else "merge")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    The lookup table is materialized once and measured. A small one is broadcast to avoid shuffling
    ``df``. A large one uses a shuffle join, with hot keys salted across tasks. Detecting hot keys
    requires a scan of ``df``, unless ``key_sizes`` provides ``n_rows`` per key.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The column order of ``df`` is preserved.
    """
    lookup = ensure_snapshot(lookup)
    if lookup.is_small:
        return _join(df, broadcast_if_small(lookup), keys, how)
    if df.isStreaming:
        raise ValueError(
            "a table too large to broadcast must be attached inside each batch"
        )
    return salted_join(df, lookup.rows, keys, how, key_sizes)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookup``'s salted sort-merge join, for a lookup table about as large as ``df``."""
    df, salted_lookup = _salt_hot_keys(df, lookup, keys, key_sizes)
    return _join(df, salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_sizes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, splitting each hot key's rows and replicating its lookup row."""
    key_columns = [quoted(key) for key in keys]
    # Equal keys only hash to the same value if their types match on both sides.
    key_types = [field.dataType for field in df.select(*key_columns).schema]
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in zip(key_columns, key_types))
    )
    max_rows = get_max_group_rows(df.sparkSession)
    if key_sizes is None:
        fraction = min(_SAMPLES_PER_HOT_KEY / max_rows, 1.0)
        key_sizes = df.selectExpr(*key_columns, f"{1 / fraction}D AS n_rows").sample(
            fraction, seed=0
        )
    hot_keys = broadcast_if_small(
        key_sizes.groupBy(key_hash.alias("_hash"))
        .agg(expr(f"int(ceil(sum(n_rows) / {max_rows})) AS _pieces"))
        .filter("_pieces > 1")
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        joined = side.join(hot_keys, key_hash == col("_hash"), "left")
        return joined.withColumn("_salt", expr(salt_sql)).drop(
            "_hash", "_pieces", "_source"
        )

    # Salting by partition ID also spreads duplicate rows, and is stable across task retries.
    return (
        add_salt(
            df.withColumn("_source", spark_partition_id()), "_source % nvl(_pieces, 1)"
        ),
        add_salt(lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
    )

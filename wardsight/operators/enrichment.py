"""Assign hospitals to regions in proportion to regional population."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    shiftright,
    struct,
    when,
)

from wardsight.functions.draws import DEFAULT_SEED, ticket
from wardsight.functions.names import DEFAULT_RULES, NameRules, clean_name
from wardsight.functions.text import quoted
from wardsight.operators.evaluation import with_columns_evaluated_once
from wardsight.operators.joins import join_lookup, salted_join
from wardsight.session import max_broadcast_bytes
from wardsight.workspace import Snapshot, checkpoint, ensure_snapshot, create_snapshot

UNKNOWN_REGION = "Unknown"

_HASH_BUCKET_BITS = 12
_DRAW_BLOCKS = 1024
# Conservative size estimate for a row holding a raw and a cleaned name.
_SPELLING_BYTES = 256
_INVALID_WEIGHTS_MESSAGE = (
    "populations must not be negative, and at least one must be positive"
)


@dataclass(frozen=True)
class RegionAssignment:
    """Assigned ``hospitals``, with ``draw_no`` and ``region``, and the per-region ``quotas``."""

    hospitals: DataFrame
    quotas: DataFrame
    n_hospitals: int


@dataclass(frozen=True)
class EnrichmentResult:
    """Records enriched with a cleaned name and region, plus the region assignment used."""

    records: DataFrame
    assignment: RegionAssignment
    n_unmapped: int


def count_spellings(
    records: DataFrame, rules: NameRules = DEFAULT_RULES, name_column: str = "hospital"
) -> DataFrame:
    """Return ``hospital, hospital_cleaned, n_rows`` per raw name, cleaning each name only once."""
    raw_name = col(quoted(name_column)).alias("hospital")
    counts = records.groupBy(raw_name).agg(expr("count(*) AS n_rows"))
    cleaned = with_columns_evaluated_once(
        counts, hospital_cleaned=clean_name(col("hospital"), rules)
    )
    return cleaned.select("hospital", "hospital_cleaned", "n_rows")


def distinct_hospitals(spellings: DataFrame) -> DataFrame:
    """Return ``hospital_cleaned, n_spellings, n_rows`` per non-null cleaned name."""
    non_null = spellings.filter("hospital_cleaned IS NOT NULL")
    aggregates = expr("count(*) AS n_spellings"), expr("sum(n_rows) AS n_rows")
    return non_null.groupBy("hospital_cleaned").agg(*aggregates)


def apportion(weights: DataFrame, total: int) -> DataFrame:
    """Share ``total`` places among the rows of ``region, ord, population`` by largest remainder.

    Returns ``region, ord, quota`` and the region's places, ``range_start`` up to ``range_end``.
    Remainders are compared as whole numbers, and equal ones go to the lower ``ord``. Fails on a
    negative population or a total population of 0. The windows span only the list of regions.
    """
    return _snapshot_nonempty_quotas(_compute_quotas(weights, total)).rows


def _snapshot_nonempty_quotas(quotas: DataFrame) -> Snapshot:
    snapshot = create_snapshot(quotas)
    if snapshot.n_rows == 0:
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    return snapshot


def _compute_quotas(weights: DataFrame, total: int) -> DataFrame:
    total_population = f"""CASE WHEN min(coalesce(population, -1)) OVER () >= 0
                         AND max(population) OVER () > 0
                        THEN sum(cast(population AS decimal(19, 0))) OVER ()
                        ELSE raise_error('{_INVALID_WEIGHTS_MESSAGE}') END"""
    remaining_slots = f"{total} - sum(share DIV everyone) OVER ()"
    rank = "row_number() OVER (ORDER BY share % everyone DESC, ord)"
    return (
        weights.withColumn("everyone", expr(total_population))
        .withColumn("share", expr(f"cast(population AS decimal(19, 0)) * {total}"))
        .withColumn(
            "quota", expr(f"share DIV everyone + if({rank} <= {remaining_slots}, 1, 0)")
        )
        .withColumn(
            "range_end", expr("sum(quota) OVER (ORDER BY ord ROWS UNBOUNDED PRECEDING)")
        )
        .selectExpr(
            "region", "ord", "quota", "range_end - quota AS range_start", "range_end"
        )
    )


def assign_random_rank(
    df: DataFrame, id_column: str, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Add ``draw_no``, a zero-based seeded random rank per ID, and count the distinct IDs.

    Rows are bucketed evenly by the leading bits of a seeded hash and ranked within each bucket,
    so only the cumulative sum of bucket sizes runs in a single partition.
    """
    hashed = _with_seeded_hash(df, id_column, seed)
    bucket_sizes = hashed.groupBy("_bucket").agg(
        count_distinct(id_column).alias("_size")
    )
    buckets = create_snapshot(
        bucket_sizes.withColumn(
            "_before", expr("sum(_size) OVER (ORDER BY _bucket) - _size")
        ),
        total=expr("coalesce(sum(_size), 0)"),
    )
    local_rank = dense_rank().over(
        Window.partitionBy("_bucket").orderBy("_ticket", id_column)
    )
    ranked = join_lookup(hashed.withColumn("_place", local_rank), buckets, ["_bucket"])
    global_rank = expr("_before + _place - 1 AS draw_no")
    return ranked.select(*df.columns, global_rank), buckets.measures["total"]


def _with_seeded_hash(df: DataFrame, id_column: str, seed: int) -> DataFrame:
    hashed = df.withColumn("_ticket", ticket(seed, id_column))
    return hashed.withColumn("_bucket", shiftright("_ticket", 64 - _HASH_BUCKET_BITS))


def assign_regions(
    names: DataFrame, weights: DataFrame, seed: int = DEFAULT_SEED
) -> RegionAssignment:
    """Randomly assign ``hospital_cleaned`` names to regions, filling each quota exactly.

    A name may appear in several rows, e.g. one per spelling. Other columns are preserved.
    """
    ranked, total = assign_random_rank(names, "hospital_cleaned", seed)
    # Binning ranks into blocks turns the range join into an equi-join.
    width = total // _DRAW_BLOCKS + 1
    block_ids = f"sequence(range_start DIV {width}, greatest(range_end - 1, range_start) DIV {width})"
    blocks = _snapshot_nonempty_quotas(
        _compute_quotas(weights, total).withColumn(
            "block", expr(f"explode({block_ids})")
        )
    )
    binned = ranked.withColumn("block", expr(f"draw_no DIV {width}"))
    candidates = join_lookup(binned, blocks, ["block"])
    assigned = candidates.filter("range_start <= draw_no AND draw_no < range_end")
    quotas = blocks.rows.filter(f"block = range_start DIV {width}").drop("block")
    return RegionAssignment(
        assigned.select(*names.columns, "draw_no", "region"), quotas, total
    )


def enrich(
    records: DataFrame,
    weights: DataFrame,
    seed: int = DEFAULT_SEED,
    rules: NameRules = DEFAULT_RULES,
    name_column: str = "hospital",
) -> EnrichmentResult:
    """Append ``hospital_cleaned`` and ``region``, replacing any existing columns with those names.

    Records with the same cleaned name share a region. Records with a null name get the region
    ``Unknown`` and do not count toward any quota.

    Records are not shuffled even if there are too many spellings to broadcast: frequent spellings
    are looked up, rare ones are cleaned per row, and the region is resolved by hash range.
    """
    spellings = create_snapshot(
        count_spellings(records, rules, name_column),
        n_records=expr("coalesce(sum(n_rows), 0)"),
        unnamed=expr("coalesce(sum(if(hospital IS NULL, n_rows, 0)), 0)"),
    )
    assignment = assign_regions(
        spellings.rows.filter("hospital IS NOT NULL"), weights, seed
    )
    assigned, records = create_snapshot(assignment.hospitals), records.drop(
        "hospital_cleaned", "region"
    )

    def join_on_raw_name(table: Snapshot) -> DataFrame:
        lookup = replace(
            table, rows=table.rows.withColumnRenamed("hospital", name_column)
        )
        key_sizes = spellings.rows.withColumnRenamed("hospital", name_column)
        return join_lookup(records, lookup, [name_column], "left", key_sizes=key_sizes)

    if assigned.is_small:
        regions = assigned.rows.select("hospital", "hospital_cleaned", "region")
        enriched = join_on_raw_name(replace(assigned, rows=regions))
    else:
        cleaned_name = coalesce("_cleaned", clean_name(col(quoted(name_column)), rules))
        cleaned = with_columns_evaluated_once(
            join_on_raw_name(_get_frequent_spellings(spellings)),
            hospital_cleaned=cleaned_name,
        )
        enriched = _with_assigned_region(
            cleaned.drop("_cleaned"), assigned.rows, assignment.quotas, seed
        )
    filled = enriched.fillna({"region": UNKNOWN_REGION})
    return EnrichmentResult(filled, assignment, spellings.measures["unnamed"])


def _get_frequent_spellings(spellings: Snapshot) -> Snapshot:
    """Return ``hospital, _cleaned`` for frequent spellings, with a cutoff sized for a broadcast."""
    max_rows = max_broadcast_bytes(spellings.rows.sparkSession) / _SPELLING_BYTES
    frequent = spellings.rows.filter(
        col("n_rows") * max_rows >= spellings.measures["n_records"]
    )
    return create_snapshot(
        frequent.selectExpr("hospital", "hospital_cleaned AS _cleaned")
    )


def _with_assigned_region(
    df: DataFrame, hospitals: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add the ``region`` for each ``hospital_cleaned``, which must be null or in ``hospitals``.

    Each region covers a contiguous rank range, so its two boundary hashes identify it. The ranges
    are exploded by hash bucket into a lookup table that does not grow with the hospital count.
    """
    boundaries = quotas.filter("quota > 0").selectExpr(
        "range_start",
        "explode(array_distinct(array(range_start, range_end - 1))) AS draw_no",
    )
    sort_key = struct("_ticket", "hospital_cleaned")
    hash_ranges = (
        _with_seeded_hash(
            join_lookup(hospitals, boundaries, ["draw_no"]), "hospital_cleaned", seed
        )
        .groupBy("range_start", "region")
        .agg(
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
            expr("sequence(min(_bucket), max(_bucket)) AS buckets"),
        )
        .selectExpr("explode(buckets) AS _bucket", "_first", "_last", "region")
    )
    has_name = isnotnull("hospital_cleaned")
    hashed = _with_seeded_hash(df, "hospital_cleaned", seed)
    bucketed = hashed.withColumn("_bucket", when(has_name, col("_bucket")))
    candidates = join_lookup(bucketed, hash_ranges, ["_bucket"], "left")
    resolved = candidates.filter(
        ~has_name | sort_key.between(col("_first"), col("_last"))
    )
    return resolved.drop("_ticket", "_bucket", "_first", "_last")


def attach_population(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the ``population`` of each row's region, or null if the region is not in ``weights``."""
    return join_lookup(df, weights.select("region", "population"), ["region"], "left")


def look_up_regions(
    df: DataFrame, registry: DataFrame | Snapshot, *, by_shuffle: bool = False
) -> DataFrame:
    """Add ``region`` by looking up ``hospital_cleaned`` in a ``hospital, region`` registry.

    Unmatched names get the region ``Unknown`` and have ``is_unmapped`` set to true.
    ``by_shuffle`` forces a shuffle join even if the registry is small enough to broadcast.
    """
    registry = ensure_snapshot(registry)
    lookup = registry.rows.selectExpr("hospital AS hospital_cleaned", "region")
    df, keys = df.drop("region"), ["hospital_cleaned"]
    if by_shuffle:
        joined = salted_join(df, lookup, keys, "left")
    else:
        joined = join_lookup(df, replace(registry, rows=lookup), keys, "left")
    return joined.withColumn("is_unmapped", isnull("region")).fillna(
        {"region": UNKNOWN_REGION}
    )


def compute_registry_coverage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count records, hospitals and unmapped records per region after a registry lookup."""
    return (
        look_up_regions(checkpoint(count_spellings(records)), registry)
        .groupBy("region")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(DISTINCT hospital_cleaned) AS n_hospitals"),
            expr("sum(if(is_unmapped, n_rows, 0)) AS n_unmapped"),
        )
    )


def assign_new_hospitals(
    records: DataFrame,
    registry: DataFrame,
    weights: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``hospital, region`` for names missing from the registry, using separate quotas."""
    names = distinct_hospitals(count_spellings(records)).select("hospital_cleaned")
    registered_names = registry.selectExpr("hospital AS hospital_cleaned")
    new_names = checkpoint(names.join(registered_names, "hospital_cleaned", "anti"))
    assigned = assign_regions(new_names, weights, seed).hospitals
    return assigned.selectExpr("hospital_cleaned AS hospital", "region")

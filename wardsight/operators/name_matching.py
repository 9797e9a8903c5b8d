"""Fuzzy matching and clustering of hospital names by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from wardsight.operators.components import connected_components
from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot, create_snapshot

_CHUNK_LENGTH = 128
_NAMES_PER_TASK = 100_000


def find_similar_names(hospitals: DataFrame) -> DataFrame:
    """Return all pairs of non-empty names at edit distance 1 as ``name_a, name_b, rows_a, rows_b``.

    ``hospitals`` must have one ``hospital_cleaned, n_rows`` row per name.
    """
    return _find_similar_pairs(_snapshot_names(hospitals))


def cluster_similar_names(hospitals: DataFrame) -> DataFrame:
    """Cluster names transitively at edit distance 1, taking the most frequent name as canonical.

    Returns ``hospital_cleaned, canonical_name, cluster_names, cluster_rows`` per non-empty name.
    """
    names = _snapshot_names(hospitals)
    # Nodes sort by descending row count, then name, so a cluster's minimum is its canonical name.
    edges = _find_similar_pairs(names).selectExpr(
        "struct(-rows_a AS rarity, name_a AS name) AS node",
        "struct(-rows_b AS rarity, name_b AS name) AS other",
    )
    members = connected_components(edges)
    clusters = members.groupBy("component").agg(
        expr("min(node).name AS canonical_name"),
        expr("count(*) AS cluster_names"),
        expr("-sum(node.rarity) AS cluster_rows"),
    )
    clustered = join_lookup(
        members.selectExpr("node.name", "component"), clusters, ["component"]
    )
    return join_lookup(
        names.rows, clustered.drop("component"), ["name"], "left"
    ).selectExpr(
        "name AS hospital_cleaned",
        "coalesce(canonical_name, name) AS canonical_name",
        "coalesce(cluster_names, 1) AS cluster_names",
        "coalesce(cluster_rows, n_rows) AS cluster_rows",
    )


def _snapshot_names(hospitals: DataFrame) -> Snapshot:
    non_empty = hospitals.selectExpr("hospital_cleaned AS name", "n_rows").filter(
        "name <> ''"
    )
    return create_snapshot(non_empty.withColumn("id", xxhash64("name")))


def _find_similar_pairs(names: Snapshot) -> DataFrame:
    # Each name explodes into dozens of patterns, so use more partitions than the input size implies.
    parallelism = names.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, names.n_rows // _NAMES_PER_TASK)
    patterns = _wildcard_patterns(names.rows.repartition(n_partitions, "id"))
    # Spark's size estimate ignores the explode fan-out, so hint a merge join to prevent a broadcast.
    candidates = patterns.alias("a").join(patterns.alias("b").hint("merge"), "pattern")
    id_pairs = (
        candidates.filter("a.id < b.id")
        .selectExpr("a.id", "b.id AS partner")
        .distinct()
    )
    left_names = join_lookup(id_pairs, names, ["id"]).selectExpr(
        "partner AS id", "struct(name, n_rows) AS one"
    )
    name_pairs = join_lookup(left_names, names, ["id"]).selectExpr(
        "least(one, struct(name, n_rows)) AS a",
        "greatest(one, struct(name, n_rows)) AS b",
    )
    # This filter only removes false positives caused by hash collisions.
    return name_pairs.filter("levenshtein(a.name, b.name, 1) = 1").selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.n_rows AS rows_a",
        "b.n_rows AS rows_b",
    )


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Hash each name with a wildcard substituted (``gap`` 1) or inserted (0) at every position.

    ``cat`` yields ``?at, c?t, ca?`` and ``?cat, c?at, ca?t, cat?``. Two names share a pattern if
    and only if they are one edit apart, so joining on it yields no false candidates, and a pattern
    matches at most one name per character of the alphabet. Names are processed in chunks, with the
    text around each chunk hashed once, to avoid copying a long name once per character.
    """
    return (
        names.withColumn(
            "start", expr(f"explode(sequence(0, length(name), {_CHUNK_LENGTH}))")
        )
        .withColumn("gap", expr("explode(array(0, 1))"))
        .selectExpr(
            "id",
            "gap",
            f"substr(name, start + 1, {_CHUNK_LENGTH} - 1 + gap) AS piece",
            f"xxhash64(left(name, start), substr(name, start + {_CHUNK_LENGTH} + gap)) AS around",
        )
        .filter("length(piece) >= gap")
        .withColumn("place", expr("explode(sequence(0, length(piece) - gap))"))
        .selectExpr(
            "id",
            "xxhash64(around, left(piece, place), substr(piece, place + 1 + gap)) AS pattern",
        )
    )

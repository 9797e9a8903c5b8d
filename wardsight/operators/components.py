"""Connected components by iterative graph contraction.

In each step every node merges into the lowest-ranked node of its neighbourhood, and the edges are
remapped to the merged nodes (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018). With random ranks, the number of steps is logarithmic even for a
long path graph. No step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct

from wardsight.functions.draws import ticket
from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot, create_snapshot, write_aside


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the undirected edge list ``node, other``.

    A component is identified by one of its nodes. Nodes may have any orderable type; if hubs sort
    before their neighbours, star graphs collapse in the first step.
    """
    symmetric_edges_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    remaining = create_snapshot(edges.selectExpr(symmetric_edges_sql))
    merges = [_find_merge_targets(remaining.rows, step=0)]
    while (remaining := _contract_edges(remaining.rows, merges[-1])).n_rows:
        merges.append(_find_merge_targets(remaining.rows, step=len(merges)))

    # Later steps have fewer nodes, so compose the merge mappings in reverse order.
    components = merges.pop().rows.withColumnRenamed("target", "component")
    for merge in reversed(merges):
        joined = join_lookup(
            merge.rows,
            components.withColumnRenamed("node", "target"),
            ["target"],
            "left",
        )
        components = joined.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _find_merge_targets(edges: DataFrame, step: int) -> Snapshot:
    """Map each node to its ``target``, the lowest-ranked among itself and its neighbours."""

    def sort_key(column: str) -> Column:
        rank = ticket(step, column) if step else lit(0)
        return struct(rank.alias("rank"), col(column).alias("node"))

    lowest_ranked = F.min(least(sort_key("node"), sort_key("other")))
    return create_snapshot(
        edges.groupBy("node").agg(lowest_ranked["node"].alias("target"))
    )


def _contract_edges(edges: DataFrame, targets: Snapshot) -> Snapshot:
    """Remap both endpoints to their merge targets, dropping self-loops and duplicate edges."""
    half_remapped = join_lookup(edges, targets, ["node"]).selectExpr(
        "other AS node", "target AS other"
    )
    remapped = join_lookup(half_remapped, targets, ["node"]).selectExpr(
        "other AS node", "target AS other"
    )
    return create_snapshot(remapped.filter("node <> other").distinct(), write_aside)

"""Approximate nearest neighbour search by inner product, with one robust-pruned graph per shard.

Rows are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster. Each
pair of query block and shard runs in a task of bounded size, and only each query's top k matches
per shard are shuffled. Scores are computed from the original vectors in double precision.

Rows are dropped if their id or vector is null, or the vector is empty, zero, or has a null or
non-finite component. Rows are deduplicated by id, keeping the vector that sorts last. Vectors are
compared only with those of the same dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, size, xxhash64

from wardsight.llm.pruned_graph import NO_EDGE, Graph, build_graph
from wardsight.llm.texts import to_list_array
from wardsight.operators.ranking import top_n_per_group
from wardsight.workspace import Snapshot, create_snapshot, write_aside

_NODE_SCHEMA = """dimension int, shard int, node bigint, vec_ids array<bigint>, vector {vector},
            edges array<int>, is_entry boolean"""
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_LEAST_SHARD_ROWS, _MOST_SHARD_ROWS = 2**13, 2**17
_MIN_BEAM_WIDTH = 200


@dataclass(frozen=True)
class GraphIndex:
    """A materialized index with one row per node. Identical vectors in a shard share a node."""

    nodes: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int | None = None,
    degree: int = 40,
    build_width: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index all ``vec_id, embedding`` rows, in shards of up to roughly ``shard_rows`` rows.

    Smaller shards increase build parallelism, but every query searches every shard. The default
    shard size therefore grows with the square root of the row count, capped at what one task can
    build in about a minute.
    """
    vectors = _prepare_embeddings(embeddings)
    target_shard_rows = max(64 * math.isqrt(vectors.n_rows), _LEAST_SHARD_ROWS)
    shard_rows = shard_rows or min(target_shard_rows, _MOST_SHARD_ROWS)
    n_shards = vectors.n_rows // shard_rows + 1
    sharded = vectors.rows.withColumn("shard", _hash_partition_id(n_shards))
    nodes = _repartition_and_group(sharded, n_shards, "shard").applyInArrow(
        lambda shard: _index_shard(shard, degree, build_width, alpha),
        _NODE_SCHEMA.format(**dict(sharded.dtypes)),
    )
    return GraphIndex(write_aside(nodes), n_shards)


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    beam_width: int | None = None,
    block_rows: int = 2**15,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` query.

    Returns ``query_id, rank, vec_id, score``. A query never matches its own id, and ties go to the
    smaller id. If there are at most ``k`` candidates, all are returned; an empty index gives no
    rows. Other columns are ignored. The default beam width grows with the cube root of the shard
    size, which keeps recall above 0.9 even for unstructured vectors.
    """

    def beam_search(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator:
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        graph = Graph(_lists_to_matrix(nodes["edges"]), entry_points)
        width = beam_width or max(
            round(8 * len(nodes) ** (1 / 3)), _MIN_BEAM_WIDTH, 4 * k
        )
        return graph.nearest(vectors, query_vectors, max(width, k + 1))

    return _search_top_k(index, queries, k, block_rows, beam_search)


def exact_search(
    index: GraphIndex, queries: DataFrame, k: int, block_rows: int = 2**15
) -> DataFrame:
    """Run a brute-force version of ``search`` that scores every row for each query block."""

    def full_scan(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator:
        first_ids = pc.list_element(nodes["vec_ids"], 0).to_numpy()
        return (
            np.lexsort((first_ids, -(vectors @ query)))[: k + 1]
            for query in query_vectors
        )

    return _search_top_k(index, queries, k, block_rows, full_scan)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(keys).join(
        retrieved.select(*keys, lit(1).alias("hit")), keys, "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1.0D)").first()[0]


def _prepare_embeddings(embeddings: DataFrame) -> Snapshot:
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id)", f"cast(embedding AS array<{element_type}>) AS vector"
    )
    valid = vectors.filter("""vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
           AND forall(vector, x -> abs(x) < double('inf'))""")
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return create_snapshot(
        deduplicated.withColumn("dimension", size("vector")), write_aside
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group with enough partitions for one task per group, as groups are small but CPU-heavy."""
    return df.repartition(4 * n_groups, "dimension", *keys).groupBy("dimension", *keys)


def _search_top_k(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    block_rows: int,
    find_candidates: Callable,
) -> DataFrame:
    prepared_queries = _prepare_embeddings(queries)
    n_blocks = prepared_queries.n_rows // block_rows + 1

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    sides = (
        prepared_queries.rows.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", explode_partition_ids(index.n_shards)),
        index.nodes.withColumn("block", explode_partition_ids(n_blocks)),
    )
    blocks, shards = (
        _repartition_and_group(side, index.n_shards * n_blocks, "shard", "block")
        for side in sides
    )
    matches = blocks.cogroup(shards).applyInArrow(
        lambda block, nodes: _search_shard(block, nodes, k, find_candidates),
        _MATCH_SCHEMA,
    )
    ranked = top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _index_shard(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, row_to_node = np.unique(
        _lists_to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    nodes = np.arange(len(vectors))
    graph = build_graph(vectors.astype(np.float64), degree, beam_width, alpha)
    ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            **{
                key: pa.repeat(shard[key][0], len(nodes))
                for key in ("dimension", "shard")
            },
            "node": nodes,
            "vec_ids": to_list_array(ids, np.bincount(row_to_node)),
            "vector": _matrix_to_lists(vectors),
            "edges": _matrix_to_lists(graph.edges),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    block: pa.Table, nodes: pa.Table, k: int, find_candidates: Callable
) -> pa.Table:
    """Score each query's candidate nodes and return its top ``k`` matches."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(nodes):
        block, nodes = block.sort_by("vec_id"), nodes.sort_by("node")
        query_vectors, vectors = (
            _lists_to_matrix(side["vector"]).astype(np.float64)
            for side in (block, nodes)
        )
        # Ids are ascending, so only a node's first k can rank. Keep one extra for a self-match.
        ids_by_node = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        candidates_by_query = find_candidates(nodes, vectors, query_vectors)
        for query_id, query, candidates in zip(
            block["vec_id"].to_numpy(), query_vectors, candidates_by_query
        ):
            candidates = candidates[candidates != NO_EDGE]
            id_lists = ids_by_node.take(candidates)
            ids = id_lists.flatten().to_numpy()
            scores = np.repeat(
                (vectors[candidates] * query).sum(axis=1), id_lists.value_lengths()
            )
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            matches.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )

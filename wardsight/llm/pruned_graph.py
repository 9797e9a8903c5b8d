"""A robust-pruned directed graph over the vectors of one shard (Subramanya et al., 2019).

Points are inserted in batches of increasing size. The nodes expanded by a greedy search for each
new point become its candidate neighbours. Pruning repeatedly selects the nearest candidate and
drops those much closer to it than to the point, which leaves edges of diverse directions and
lengths. The reverse of each new edge is also a candidate. Search and pruning are vectorized.

Search maximizes the inner product, while pruning needs a distance. The graph is therefore built on
the vectors inverted in the unit sphere (Zhou et al., "Möbius Transformation for Fast Inner Product
Search on Graph", 2019). High-norm vectors, which dominate inner products, then lie near the origin,
and most paths pass through them. The inversion has no effect on vectors of equal norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardsight.llm.texts import spread

NO_EDGE = -1

_N_ENTRY_POINTS = 64
_GROWTH_FACTOR = 1.2
_BATCH_SIZE = 256
# Smaller norms are clamped to this fraction of the largest norm.
_MIN_NORM = 1e-6
# A beam entry packs a sort key, a node id and, in its lowest bit, an "expanded" flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """A graph with one adjacency row per node (``edges``) and search entry points (``entries``)."""

    edges: np.ndarray
    entries: np.ndarray

    def nearest(
        self, vectors: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> Iterator[np.ndarray]:
        """Yield the nodes in each query's final beam, padded to ``beam_width`` with ``NO_EDGE``."""
        points = (vectors / np.abs(vectors).max()).astype(np.float32)
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        for batch in _split_batches(scaled):
            yield from self.search(points, batch, beam_width)[0]

    def search(
        self, points: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a maximum inner product beam search; return the beams and all expanded nodes."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(points) + 1), bool)
        visited[:, self.entries] = visited[:, NO_EDGE] = True
        initial_entries = _pack_beam_entries(
            queries @ points[self.entries].T, self.entries
        )
        beams = np.sort(
            np.hstack([initial_entries, np.full((len(rows), beam_width), _EMPTY_SLOT)])
        )[:, :beam_width]
        search_path = []
        while True:
            positions = (beams & 1).argmin(axis=1)
            active = rows[beams[rows, positions] & 1 == 0]
            if not len(active):
                return _unpack_node_ids(beams), np.stack(search_path, axis=1)
            beams[active, positions[active]] |= 1
            expanded = np.full(len(rows), NO_EDGE)
            expanded[active] = _unpack_node_ids(beams[active, positions[active]])
            search_path.append(expanded)

            neighbours = self.edges[expanded[active]]
            unvisited = ~visited[active[:, None], neighbours]
            query_indices = np.repeat(active, unvisited.sum(axis=1))
            nodes = neighbours[unvisited]
            visited[query_indices, nodes] = True
            scores = np.einsum(
                "ij,ij->i", points.take(nodes, 0), queries.take(query_indices, 0)
            )
            candidates = np.full(neighbours.shape, _EMPTY_SLOT)
            candidates[unvisited] = _pack_beam_entries(scores, nodes)
            beams[active] = np.sort(np.hstack([beams[active], candidates]))[
                :, :beam_width
            ]


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Index distinct vectors by descending norm, breaking ties randomly. All nodes are reachable."""
    points, norms = _invert_norms(vectors)
    order = np.lexsort(
        (np.random.default_rng(0).random(len(points)), np.log(norms).round(2))
    )
    # Append a coordinate so that the maximum inner product identifies the nearest point.
    index_points, query_points = (
        np.column_stack([points, extra_coord]).astype(np.float32)
        for extra_coord in (-(norms**2) / 2, np.ones(len(points)))
    )
    n_inserted = min(_N_ENTRY_POINTS, len(points))
    edges = np.full((len(points), degree), NO_EDGE, np.int32)
    graph = Graph(edges, order[:n_inserted])
    while n_inserted < len(points):
        new_nodes = order[n_inserted : int(n_inserted * _GROWTH_FACTOR)]
        n_inserted += len(new_nodes)
        for nodes in _split_batches(new_nodes):
            candidates = graph.search(index_points, query_points[nodes], beam_width)[1]
            edges[nodes] = robust_prune(points, nodes, candidates, degree, alpha)
        targets, sources = _reverse_edges(edges, new_nodes)
        for nodes, candidates in zip(_split_batches(targets), _split_batches(sources)):
            candidates = np.hstack([edges[nodes], candidates])
            edges[nodes] = robust_prune(points, nodes, candidates, degree, alpha)
    return Graph(edges, _add_unreachable_entry_points(graph))


def _invert_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors with inverted norms, and the new norms, scaled so the smallest is one."""
    scales = np.abs(vectors).max(axis=1)
    scaled = vectors / scales[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    relative_norms = norms * (scales / scales.max())
    inverted_norms = 1 / np.maximum(relative_norms / relative_norms.max(), _MIN_NORM)
    return (scaled * (inverted_norms / norms)[:, None]).astype(
        np.float32
    ), inverted_norms


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A selected neighbour occludes a farther candidate that is ``alpha`` times closer to it than to
    the node. Edges that survive a factor of one are selected first, so that a dense cluster cannot
    use up all of its members' edges and trap a search.
    """
    offsets = points[candidates] - points[nodes][:, None]
    sq_dists = np.where(
        candidates == NO_EDGE, np.inf, np.einsum("ijk,ijk->ij", offsets, offsets)
    )
    order = np.argsort(sq_dists, kind="stable")[
        :, : (candidates != NO_EDGE).sum(axis=1).max()
    ]
    rows = np.arange(len(nodes))[:, None]
    candidates = candidates[rows, order]
    sq_dists = sq_dists[rows, order]
    offsets = offsets[rows, order]
    pairwise_sq_dists = (
        sq_dists[:, :, None] + sq_dists[:, None, :] - offsets @ (2 * offsets.mT)
    )

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    for factor in (1.0, alpha**2):
        occludes = factor * pairwise_sq_dists <= sq_dists[:, None, :]
        excluded = selected | (candidates == NO_EDGE)
        for i in range(candidates.shape[1]):
            accepted = ~excluded[:, i] & (free_slots > 0)
            selected[:, i] |= accepted
            free_slots -= accepted
            excluded |= occludes[:, i] & selected[:, i, None]
    edges = np.full((len(nodes), degree), NO_EDGE, np.int32)
    edges[spread(degree - free_slots)] = candidates[selected]
    return edges


def _reverse_edges(
    edges: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes' edge targets, each with a padded row of the sources ranking it highest."""
    ranks, rows = np.nonzero(edges[nodes].T != NO_EDGE)
    targets = edges[nodes[rows], ranks]
    unique_targets, counts = np.unique(targets, return_counts=True)
    target_indices, positions = spread(counts)
    within_degree = positions < edges.shape[1]
    sources = np.full((len(unique_targets), edges.shape[1]), NO_EDGE)
    sources[target_indices[within_degree], positions[within_degree]] = nodes[rows][
        np.argsort(targets, kind="stable")
    ][within_degree]
    by_count = np.argsort(counts, kind="stable")
    return unique_targets[by_count], sources[by_count]


def _add_unreachable_entry_points(graph: Graph) -> np.ndarray:
    """Return the entry points plus all nodes that are unreachable from them."""
    visited = np.zeros(len(graph.edges) + 1, bool)
    visited[NO_EDGE] = True
    frontier = graph.entries
    while len(frontier):
        visited[frontier] = True
        neighbours = graph.edges[frontier].ravel()
        frontier = np.unique(neighbours[~visited[neighbours]])
    return np.concatenate([graph.entries, np.flatnonzero(~visited)])


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into int64s, flipping negative floats' bits to preserve order."""
    bits = (-scores).view(np.int32).astype(np.int64)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes.astype(np.int64) << 1


def _unpack_node_ids(beams: np.ndarray) -> np.ndarray:
    return np.where(beams == _EMPTY_SLOT, NO_EDGE, beams % 2**32 >> 1)


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BATCH_SIZE] for start in range(0, len(rows), _BATCH_SIZE)
    ]

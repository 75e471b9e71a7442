"""Construction and beam search of a single shard's robust-pruned directed graph.

Nodes are row indices. A graph is stored as a matrix of adjacency lists (out-neighbours) padded with
-1. Every step is vectorized over nodes or queries.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import ranges

NO_NODE = -1

_BATCH_SIZE = 128
_BUILD_ROUNDS = 2
_NUM_RANDOM_ENTRIES = 16
_NUM_HIGH_NORM_ENTRIES = 256


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: The maximum out-degree of a node.
        beam: The beam width used to search for candidate neighbours.
        relaxation: An edge is pruned if a selected neighbour is this many times closer to its target.
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2


def build_graph(
    vectors: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build adjacency lists for distinct vectors, and entry points that reach every node.

    The graph starts with random edges. Each round finds candidate neighbours for every node by
    greedy search, prunes them to a diverse subset, then adds reverse edges and prunes again. Inner
    product depends on both direction and norm, so edges are based on direction and the entry
    points include the highest-norm vectors.
    """
    (points, norms), num_nodes = normalize_vectors(vectors), len(vectors)
    permutation = np.random.default_rng(0).permutation(num_nodes)
    entry_points = permutation[:_NUM_RANDOM_ENTRIES]
    strides = permutation[: config.degree]
    adjacency = (np.arange(num_nodes)[:, None] + strides) % num_nodes
    for _ in range(_BUILD_ROUNDS):
        candidates = beam_search(
            points, adjacency, entry_points, points, config.beam, with_trail=True
        )
        adjacency = _prune_neighbours(
            points, np.hstack([candidates, adjacency]), config.degree, config.relaxation
        )
        bidirectional_edges = np.hstack(
            [adjacency, _reverse_edges(adjacency, 2 * config.degree)]
        )
        adjacency = _prune_neighbours(
            points, bidirectional_edges, config.degree, config.relaxation
        )
    return adjacency, _add_missing_entry_points(
        np.union1d(entry_points, np.argsort(-norms)[:_NUM_HIGH_NORM_ENTRIES]), adjacency
    )


def beam_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
    with_trail: bool = False,
) -> np.ndarray:
    """Return the top ``width`` nodes by inner product that greedy search finds for each query.

    ``with_trail`` appends the first nodes expanded, which provide a graph's long-range edges.
    """
    results = []
    for start in range(0, len(queries), _BATCH_SIZE):
        beam, path = _greedy_search(
            points, adjacency, entry_points, queries[start : start + _BATCH_SIZE], width
        )
        results.append(np.hstack([beam, path]) if with_trail else beam)
    return np.vstack(results)


def _greedy_search(
    points, adjacency, entry_points, queries, width
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's best unexpanded node until its whole beam has been expanded."""
    row_idx = np.arange(len(queries))[:, None]
    visited, expanded = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = expanded[:, NO_NODE] = True
    beam = np.full((len(queries), width), NO_NODE)
    costs = np.full((len(queries), width), np.inf)
    path = np.full((len(queries), width // 4), NO_NODE)
    candidates = np.tile(entry_points, (len(queries), 1))
    for step in range(len(points) + 1):
        query_idx, candidate_idx = np.nonzero(~visited[row_idx, candidates])
        node_ids = candidates[query_idx, candidate_idx]
        visited[query_idx, node_ids] = True
        new_costs = np.full(candidates.shape, np.inf)
        new_costs[query_idx, candidate_idx] = -np.einsum(
            "ij,ij->i", points[node_ids], queries[query_idx]
        )
        beam = np.hstack([beam, candidates])
        costs = np.hstack([costs, new_costs])
        top_idx = np.argsort(costs, axis=1, kind="stable")[:, :width]
        beam = beam[row_idx, top_idx]
        costs = costs[row_idx, top_idx]

        unexpanded = ~expanded[row_idx, beam]
        if not unexpanded.any():
            break
        current = beam[row_idx, unexpanded.argmax(axis=1)[:, None]]
        expanded[row_idx, current] = True
        path[:, step : step + 1] = current
        candidates = adjacency[current[:, 0]]
    return beam, path


def _prune_neighbours(
    points: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float
) -> np.ndarray:
    """Select each node's nearest candidates that are not occluded by an already selected neighbour.

    Strict pruning runs first, and the relaxed rule fills only the remaining slots. This prevents a
    cluster of near-duplicates from displacing the edges that lead out of the cluster.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    adjacency = np.full((len(points), degree), NO_NODE)
    for start in range(0, len(points), _BATCH_SIZE):
        nodes = np.arange(start, min(start + _BATCH_SIZE, len(points)))
        batch_candidates = candidates[nodes]
        deltas = (points[batch_candidates] - points[nodes, None]).astype(np.float32)
        gram = deltas @ deltas.transpose(0, 2, 1)
        sq_dist = np.einsum("ijj->ij", gram).copy()
        excluded = (batch_candidates == NO_NODE) | (batch_candidates == nodes[:, None])
        min_selected_sq_dist = np.full_like(sq_dist, np.inf)
        num_selected = np.zeros(len(nodes), int)
        for factor in sorted({1.0, relaxation**2}):
            while (
                eligible := ~excluded & (factor * min_selected_sq_dist > sq_dist)
            ).any():
                row_idx = np.flatnonzero(eligible.any(axis=1))
                selected_idx = np.where(
                    eligible[row_idx], sq_dist[row_idx], np.inf
                ).argmin(axis=1)
                adjacency[nodes[row_idx], num_selected[row_idx]] = batch_candidates[
                    row_idx, selected_idx
                ]
                selected_sq_dist = (
                    sq_dist[row_idx]
                    + sq_dist[row_idx, selected_idx, None]
                    - 2 * gram[row_idx, selected_idx]
                )
                min_selected_sq_dist[row_idx] = np.minimum(
                    min_selected_sq_dist[row_idx], selected_sq_dist
                )
                num_selected[row_idx] += 1
                excluded[row_idx, selected_idx] = excluded[num_selected == degree] = (
                    True
                )
    return adjacency


def _reverse_edges(adjacency: np.ndarray, max_edges: int) -> np.ndarray:
    """Return up to ``max_edges`` in-neighbours per node, preferring those that rank it highest."""
    slot, source = np.nonzero(adjacency.T != NO_NODE)
    order = np.argsort(adjacency[source, slot], kind="stable")
    source, target = source[order], adjacency[source, slot][order]
    in_degrees = np.bincount(target, minlength=len(adjacency))
    rank = ranges(np.zeros_like(in_degrees), in_degrees)
    incoming = np.full((len(adjacency), max_edges), NO_NODE)
    incoming[target[rank < max_edges], rank[rank < max_edges]] = source[
        rank < max_edges
    ]
    return incoming


def _add_missing_entry_points(
    entry_points: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the entry points, extended with one for each unreachable part of the graph."""
    visited = np.zeros(len(adjacency) + 1, bool)
    frontier = entry_points
    entry_points = list(entry_points)
    visited[NO_NODE] = True
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(adjacency[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points.extend(frontier)
    return np.array(entry_points)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of ``vectors``, which must be nonzero."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / scaled_norms, (scales * scaled_norms).ravel()

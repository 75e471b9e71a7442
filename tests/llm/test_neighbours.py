import numpy as np
import pytest

from tests.compare import to_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns
from tickloom.llm.neighbours import build_index, find_nearest_neighbours
from tickloom.llm.proximity_graph import NO_NODE, GraphConfig, beam_search, build_graph

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1800, 24))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
    else:
        points[::3] = points[0] + 1e-3 * points[::3]
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("kind", ["uneven lengths", "a third near copies"])
def test_recall_against_brute_force(spark, kind):
    points = generate_vectors(kind)
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=1000)
    neighbours = to_sorted_tuples(
        find_nearest_neighbours(
            index, vectors.filter("vec_id % 20 = 0"), 20, block_rows=50
        )
    )
    dot_products = points @ points.T - np.diag(np.full(len(points), np.inf))
    ground_truth = {
        (q, v)
        for q in range(0, len(points), 20)
        for v in np.argsort(-dot_products[q])[:20]
    }
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in neighbours}
    ) >= 0.95 * len(ground_truth)
    assert all(
        score == pytest.approx(dot_products[q, v], rel=1e-12)
        for q, _, v, score in neighbours
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors = table(
        spark, [*rows, *enumerate(invalid, 10), (None, [5.0, 5.0])], VECTORS_SCHEMA
    )
    vectors = with_conflicting_columns(vectors, "shard", "vector", "score")
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert to_sorted_tuples(neighbours) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_returns_lowest_ids_among_identical_vectors(spark):
    vectors = table(spark, [(n, [0.1, 0.7]) for n in range(500)], VECTORS_SCHEMA)
    neighbours = find_nearest_neighbours(
        build_index(vectors, shard_rows=100), vectors.filter("vec_id = 1"), 3
    )
    assert to_sorted_tuples(neighbours, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_deduplicates_neighbours_by_id(spark):
    rows = [(0, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.5, 0.0])]
    vectors = table(
        spark, [*rows, *((1, [5.0 + n, 1.0]) for n in range(5))], VECTORS_SCHEMA
    )
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 0"), 3
    )
    assert to_sorted_tuples(neighbours) == [
        (0, 1, 1, 9.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 1.5),
    ]


def test_results_are_independent_of_tile_size(spark):
    vectors = table(
        spark,
        list(enumerate(generate_vectors("uneven lengths")[:900].tolist())),
        VECTORS_SCHEMA,
    )
    index = build_index(vectors, shard_rows=200)
    queries = vectors.filter("vec_id % 20 = 0")
    untiled, tiled = (
        to_sorted_tuples(
            find_nearest_neighbours(index, queries, 20, block_rows=10, tile=tile)
        )
        for tile in (1, 3)
    )
    assert tiled == untiled and len(untiled) == 45 * 20


def test_empty_input_produces_no_neighbours(spark):
    vectors = table(spark, [], VECTORS_SCHEMA)
    assert (
        to_sorted_tuples(find_nearest_neighbours(build_index(vectors), vectors, 5))
        == []
    )


def test_sparse_graph_respects_degree_and_all_nodes_are_reachable():
    points = generate_vectors("a third near copies")[:600]
    adjacency, entry_points = build_graph(points, GraphConfig(degree=2, beam=8))
    assert adjacency.shape == (600, 2) and (adjacency != np.arange(600)[:, None]).all()
    assert NO_NODE not in beam_search(points, adjacency, entry_points, points[:1], 600)

from random import Random

import pyarrow as pa
import pytest

from tests.compare import to_sorted_tuples
from tickloom.operators.graph import connected_components

SHUFFLED_NODES = Random(1).sample(range(120), 120)
GRAPHS = {
    "chain": [(node, node + 1) for node in range(150)],
    "shuffled chain": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub": [(75, node) for node in range(150)],
    "islands": [
        (Random(n).randrange(200), Random(-n - 999).randrange(200)) for n in range(110)
    ],
    "loops and nulls": [(1, 1), (2, None), (3, 4), (4, 3)],
}


def reference_components(edges) -> list[tuple]:
    components = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


@pytest.mark.parametrize("edges_per_task", [40, 1000])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_are_independent_of_edges_per_task(
    spark, shape, edges_per_task
):
    edges = spark.createDataFrame(
        pa.table(list(zip(*GRAPHS[shape])), ["here", "there"])
    )
    actual = connected_components(edges, "here", "there", edges_per_task)
    assert to_sorted_tuples(actual) == reference_components(GRAPHS[shape])

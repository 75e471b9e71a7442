"""Distributed connected components by iterative graph contraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tickloom.operators.kernels import collapse_edges
from tickloom.session import checkpoint_df

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node in its ``component``.

    Each iteration splits the edges into partitions of bounded size and contracts their local
    components. Links between partitions form a much smaller graph for the next iteration. Range
    partitioning reduces a long chain to one edge per partition in a single iteration and spreads
    a high-degree node across several partitions.
    """
    node_type = edges.schema[src_col].dataType.simpleString()
    contractions = []
    while True:
        edges = checkpoint_df(_dedupe_edges(edges, src_col, dst_col))
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.repartitionByRange(num_tasks, "low", "high")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        local_roots = partitioned.mapInPandas(
            collapse_edges, f"node {node_type}, root {node_type}"
        )
        if num_tasks == 1:
            break
        local_roots = checkpoint_df(local_roots)
        parents = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        contractions.append(parents)
        edges = local_roots.join(parents, "node").join(
            parents.toDF("root", "root_parent"), "root"
        )
        src_col, dst_col = "parent", "root_parent"

    components = local_roots.toDF("node", "component")
    for parents in reversed(contractions):
        components = parents.join(
            components.toDF("parent", "component"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    return checkpoint_df(components)


def _dedupe_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return ordered.where(col("low") < col("high")).distinct()

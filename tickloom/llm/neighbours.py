"""Approximate nearest-neighbour search by inner product over sharded, robust-pruned graphs.

Vectors are hash-partitioned into shards of bounded size, which spreads duplicates and clusters
evenly. Each shard builds its own graph. Every query block searches every shard, and the results are
merged. A task processes a tile of several shards and blocks and emits only the top k per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickloom.llm.arrays import (
    to_list_array,
    mark_run_starts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)
from tickloom.llm.proximity_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    normalize_vectors,
)
from tickloom.session import checkpoint_df

SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 4096
SEARCH_BEAM = 80

# Default upper bound on both the number of shards and the number of query blocks per task.
MAX_TILE = 8

_TILES_PER_CORE = 4
_NODES_SCHEMA = (
    "shard int, dimensions int, node int, ids array<long>, vector array<double>, "
    "links array<int>, entry boolean"
)
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index: a persistable table of all ``nodes`` and the number of ``shards``."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = SHARD_ROWS,
) -> GraphIndex:
    """Build a graph index over the valid rows of ``vectors`` (vec_id, embedding).

    Rows are skipped if the id or vector is null, or the vector is empty, zero, or has a null or
    non-finite component. Rows are deduplicated, and equal vectors within a shard share a node.
    """
    sharded_df, num_shards = _hash_partition(vectors, "shard", shard_rows)
    grouped = sharded_df.groupBy("shard", "dimensions")
    nodes = grouped.applyInArrow(
        lambda shard: _index_shard(shard, config), _NODES_SCHEMA
    )
    return GraphIndex(checkpoint_df(nodes), num_shards)


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    count: int,
    beam_width: int = SEARCH_BEAM,
    block_rows: int = QUERY_BLOCK_ROWS,
    tile: int | None = None,
) -> DataFrame:
    """Find the approximate top ``count`` rows by inner product for each query (vec_id, embedding).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by the lowest id. A query never matches its own id or a vector of a different
    dimension, and queries that are invalid for indexing return no rows. If several vectors share
    an id, the highest score is used. A larger ``beam_width`` improves recall but takes longer.

    Each task searches ``tile`` shards for ``tile`` blocks, which shrinks the shuffle by that factor
    without affecting results. The default is the largest tile size that keeps every core busy.
    """
    queries, num_blocks = _hash_partition(queries, "block", block_rows)
    target_tasks = (
        _TILES_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    tile = tile or max(
        1, min(MAX_TILE, math.isqrt(index.shards * num_blocks // target_tasks))
    )
    grid_rows = math.ceil(index.shards / tile)
    grid_cols = math.ceil(num_blocks / tile)
    tiled_nodes = index.nodes.withColumns(
        {"down": col("shard") % grid_rows, "across": _explode_partition_ids(grid_cols)}
    )
    tiled_queries = queries.withColumns(
        {"down": _explode_partition_ids(grid_rows), "across": col("block") % grid_cols}
    )
    tile_keys = ("down", "across", "dimensions")
    candidates = (
        tiled_nodes.groupBy(*tile_keys)
        .cogroup(tiled_queries.groupBy(*tile_keys))
        .applyInArrow(
            lambda nodes, query_rows: _search_tile(
                nodes, query_rows, count, max(beam_width, count + 1)
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= count)
    )


def _hash_partition(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash-based partition id, and the partition count."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_df = vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    row_hash = xxhash64("vec_id", "embedding")
    num_partitions = max(
        1,
        math.ceil(
            valid_df.select(count_distinct(row_hash)).first()[0] / rows_per_partition
        ),
    )
    key_columns = {
        "dimensions": size("embedding"),
        partition_col: pmod(row_hash, num_partitions).cast("int"),
    }
    return valid_df.distinct().withColumns(key_columns), num_partitions


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _index_shard(shard: pa.Table, config: GraphConfig) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    embeddings = _lists_to_matrix(shard["embedding"]).astype(float)
    vectors, row_to_node = np.unique(embeddings, axis=0, return_inverse=True)
    adjacency, entry_points = build_graph(vectors, config)
    node_ids = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "shard": shard["shard"][: len(vectors)],
            "dimensions": shard["dimensions"][: len(vectors)],
            "node": node_ids,
            "ids": to_list_array(
                ids[np.lexsort((ids, row_to_node))],
                sizes_to_offsets(np.bincount(row_to_node)),
            ),
            "vector": _matrix_to_lists(vectors),
            "links": _matrix_to_lists(adjacency.astype(np.int32)),
            "entry": np.isin(node_ids, entry_points),
        }
    )


def _search_tile(
    nodes: pa.Table, queries: pa.Table, count: int, beam_width: int
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULTS_SCHEMA.empty_table()
    shards = _split_by_column(nodes, "shard")
    return pa.concat_tables(
        _top_k_per_query(
            pa.concat_tables(
                _search_shard(shard, block, count, beam_width) for shard in shards
            ),
            count,
        )
        for block in _split_by_column(queries, "block")
    )


def _split_by_column(table: pa.Table, column: str) -> list[pa.Table]:
    values = table[column].to_numpy()
    return [table.filter(values == value) for value in np.unique(values)]


def _search_shard(
    nodes: pa.Table, block: pa.Table, count: int, beam_width: int
) -> pa.Table:
    nodes = nodes.sort_by("node")
    points = _lists_to_matrix(nodes["vector"])
    queries = _lists_to_matrix(block["embedding"]).astype(float)
    entry_points = np.flatnonzero(nodes["entry"].to_numpy())
    beams = beam_search(
        points,
        _lists_to_matrix(nodes["links"]),
        entry_points,
        normalize_vectors(queries)[0],
        beam_width,
    )
    query_idx, beam_idx = np.nonzero(beams != NO_NODE)
    node_ids = beams[query_idx, beam_idx]
    # Sum from left to right so that equal vectors get identical scores in every shard.
    score = sum(
        q[query_idx] * p[node_ids] for q, p in zip(queries.T.copy(), points.T.copy())
    )

    ids = nodes["ids"].combine_chunks()
    sizes = ids.value_lengths().to_numpy()
    capped_sizes = np.minimum(sizes[node_ids], count + 1)
    vec_id = ids.flatten().to_numpy()[
        ranges(sizes_to_offsets(sizes)[node_ids], capped_sizes)
    ]
    query_idx, score = (
        query_idx[sizes_to_parent_indices(capped_sizes)],
        score[sizes_to_parent_indices(capped_sizes)],
    )
    query_id = block["vec_id"].to_numpy()[query_idx]
    return _top_k_per_query(
        pa.table([query_id, vec_id, score], schema=_RESULTS_SCHEMA), count
    )


def _top_k_per_query(candidates: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count`` distinct ids and their best scores, excluding its own id."""
    query_id, vec_id, score = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((-score, vec_id, query_id))
    order = order[
        mark_run_starts(query_id[order], vec_id[order]) & (query_id != vec_id)[order]
    ]
    order = order[np.lexsort((-score[order], query_id[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
    return candidates.take(order[rank < count])

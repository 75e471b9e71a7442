"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into ``distance + m`` blocks, two fingerprints that differ in at most ``distance`` bits
share at least ``m`` blocks. Distinct fingerprints are bucketed on each combination of ``m`` blocks,
and candidates are verified by Hamming distance, so there are no false negatives or false positives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, ranges
from tickloom.llm.columns import (
    apply_in_chunks,
    document_key,
    alias_columns,
    pack_rows,
    iter_chunk_slices,
    unpack_rows,
)
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.operators.kernels import label_components
from tickloom.session import checkpoint_df

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Larger buckets are split into chunks of about this many fingerprints, which are compared pairwise.
BUCKET_CHUNK_SIZE = 1024

_FINGERPRINT_BITS = 64
_TARGET_BUCKET_SIZE = 64
_MAX_MASKS = 256


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 (seed 42) of more than half of the space-joined shingles, including duplicates.
    A text shorter than ``shingle_words`` is a single shingle. Null or blank text hashes to zero.
    """
    return apply_in_chunks(
        text, lambda: partial(_compute_fingerprints, width=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    The component id is the minimum ``doc_id`` reachable through edges of at most ``max_distance``
    bits. Texts without words share fingerprint zero and are matched normally. Duplicate rows are
    preserved. Rows with a null id are also matched, but never supply the component id, so it is
    null only if every id in the group is null.
    """
    fingerprints = checkpoint_df(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    with_roots = checkpoint_df(
        _assign_component_roots(fingerprints, col("doc_id"), max_distance).filter(
            "NOT alone"
        )
    )
    component_ids = checkpoint_df(
        with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    groups = checkpoint_df(
        lookup_join(with_roots, component_ids, ["root"]).drop("root", "first", "alone")
    )
    return lookup_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties on id are broken by text hash. Among rows with the same id and
    text, an arbitrary one is kept. Empty input returns an empty result.
    """
    key = document_key()
    fingerprints = checkpoint_df(
        docs.select(*alias_columns(key), _fingerprint_column(shingle_words))
    )
    with_roots = _assign_component_roots(fingerprints, struct(*key), max_distance)
    canonical_keys = (
        with_roots.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    distinct_docs = pack_rows(docs, **key).dropDuplicates(list(key))
    return unpack_rows(distinct_docs.join(canonical_keys, list(key), "left_semi"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_part: int = BUCKET_CHUNK_SIZE,
) -> DataFrame:
    """Return edges (``low``, ``high``) that span each group of near-duplicate fingerprints.

    Each bucket emits a spanning forest instead of all matching pairs. This preserves the connected
    components while keeping the edge count proportional to the size of a cluster.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    distinct = checkpoint_df(fingerprints.select("fingerprint").distinct())
    masks = np.array(build_block_masks(distinct.count(), max_distance), np.uint64).view(
        np.int64
    )
    value = col("fingerprint")
    buckets = [xxhash64(lit(mask), value.bitwiseAND(mask)) for mask in masks.tolist()]
    members = distinct.select(value, explode(array(*buckets)).alias("bucket"))

    chunk_counts = members.groupBy("bucket").agg(
        ceil(count("*") / bucket_part).alias("parts")
    )
    members = lookup_join(
        members, checkpoint_df(chunk_counts.filter("parts > 1")), ["bucket"], "left"
    )
    num_chunks = coalesce("parts", lit(1))
    chunk_id = pmod(xxhash64(value), num_chunks)
    tiles = (
        members.withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .groupBy("bucket", least(chunk_id, "other"), greatest(chunk_id, "other"))
        .agg(collect_list(value).alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(_iter_spanning_edges, max_distance=max_distance)
    return tiles.select("members").mapInArrow(find_edges, "low long, high long")


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more and wider masks to limit random bucket collisions. The matches found do
    not depend on ``num_fingerprints``.
    """
    shared_blocks = 1
    while (
        num_fingerprints
        > _TARGET_BUCKET_SIZE
        * 2 ** (_FINGERPRINT_BITS * shared_blocks / (max_distance + shared_blocks))
        and math.comb(max_distance + shared_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        shared_blocks += 1
    num_blocks = max_distance + shared_blocks
    masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(combination) for combination in combinations(masks, shared_blocks)]


def _fingerprint_column(shingle_words: int) -> Column:
    return fingerprint("text", shingle_words).alias("fingerprint")


def _assign_component_roots(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return one row per fingerprint with its minimum sort key (``first``) and component ``root``.

    The root is the component's minimum fingerprint. ``alone`` flags fingerprints with no duplicates
    or edges. Duplicates are aggregated before the shuffle, so they never reach a join.
    """
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance), "low", "high"
    )
    deduplicated = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    with_roots = deduplicated.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return with_roots.select(
        "fingerprint",
        "first",
        coalesce("root", "fingerprint").alias("root"),
        expr("root IS NULL AND copies = 1").alias("alone"),
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    tokenized = [
        text.lower().split()
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
    word_counts = np.array([len(words) for words in tokenized])
    buffer = b"".join(b" ".join(words) + b" " for words in tokenized if words)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_idx = sizes_to_parent_indices(shingle_counts)
    first_word_idx = ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    shingle_ends = (
        word_starts[first_word_idx + np.minimum(word_counts, width)[text_idx]] - 1
    )
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(buffer[start:end], 42)
        for start, end in zip(
            word_starts[first_word_idx].tolist(), shingle_ends.tolist()
        )
    ]

    # Count byte values, then expand to bits: this takes an eighth of the steps of counting each bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(tokenized) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["members"]):
            tiles = batch["members"][chunk_slice]
            members = tiles.flatten().to_numpy()
            tile_sizes = tiles.value_lengths().to_numpy()
            nodes, node_idx = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _iter_near_duplicate_pairs(
                members.view(np.uint64), tile_sizes, max_distance
            ):
                left = roots[node_idx[left]]
                right = roots[node_idx[right]]
                if (left != right).any():
                    roots = label_components(len(nodes), left, right)[roots]
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"low": nodes[roots[is_non_root]], "high": nodes[is_non_root]}
            )


def _iter_near_duplicate_pairs(
    members: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of near duplicates within each tile, one index offset at a time."""
    left = np.arange(len(members))
    remaining_in_tile = np.repeat(np.cumsum(tile_sizes), tile_sizes) - left - 1
    for offset in range(1, tile_sizes.max()):
        left = left[remaining_in_tile[left] >= offset]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        yield matches, matches + offset

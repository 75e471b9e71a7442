"""NumPy routines for passage deduplication: compact windows, interval joins and alignment.

Positions are zero-based shingle indices within a document. A passage is identified by the position
of its first shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import (
    mark_run_starts,
    merge_intervals,
    sizes_to_parent_indices,
    mix64,
)

ColumnArrays = dict[str, np.ndarray]

# Must be odd, so that multiplication is an invertible permutation of 32-bit positions.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match thresholds and MinHash search settings for near-duplicate passages.

    Two passages match if they have at least ``min_words`` words, share their first and last
    shingles, differ in at most ``max_gap_words`` consecutive words, and their shingles have a
    Jaccard similarity of at least ``similarity``. They are a candidate pair if at least
    ``min_votes`` of their ``hashes`` MinHash values are equal.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    max_gap_words: int = 10
    hashes: int = 4
    min_votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_votes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit into a passage, and the votes into the hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_step(self) -> int:
        """Maximum distance between consecutive shared shingles in a match."""
        return self.max_gap_words + self.shingle_words

    @property
    def reach(self) -> int:
        """Number of context shingles on each side of a window's anchor."""
        return self.width + self.max_step


def find_cartesian_tree_nodes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
):
    """Find the nodes that span at least ``width`` values in the Cartesian tree of each range.

    Returns each node's range index and its ``left``, ``anchor`` and ``right``, relative to the
    range start. The anchor is the position of a minimum in ``[left, right)``. All trees are built
    together, level by level. Ties are broken by hashed position to keep the trees shallow for
    repetitive texts.
    """
    positions = np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )
    keys = np.append(
        values >> 32 << 32 | positions.astype(np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    tree_ids = np.arange(len(starts))
    left = np.zeros_like(starts)
    right = ends - starts
    nodes = [np.empty((4, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        tree_ids = tree_ids[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        bounds = (np.column_stack([left, right]) + starts[tree_ids, None]).ravel()
        min_keys = np.minimum.reduceat(keys[: bounds[-1] + 1], bounds)[::2]
        anchor = (
            min_keys.astype(np.uint32) * pow(_HASH_MULTIPLIER, -1, 2**32)
        ).astype(np.int64)
        nodes.append(np.stack([tree_ids, left, anchor, right]))
        tree_ids = np.repeat(tree_ids, 2)
        left = np.column_stack([left, anchor + 1])
        right = np.column_stack([anchor, right])
        left, right = left.ravel(), right.ravel()
    return np.hstack(nodes)


def build_compact_windows(
    shingles: np.ndarray, text_offsets: np.ndarray, rule: PassageMatchConfig
) -> ColumnArrays:
    """Build compact windows per hash function for texts whose words start at ``text_offsets``.

    All passages of ``text`` that start in ``[start, end)`` share the MinHash ``signature``, which
    comes from the shingle at ``anchor``. ``ambiguous`` marks windows whose anchor shingle occurs
    more than once in the text, and ``opens`` marks the text's first window with each signature.
    A signature modulo ``rule.hashes`` is the index of its hash function.
    """
    starts = np.minimum(text_offsets[:-1], len(shingles))
    ends = text_offsets[1:] - rule.shingle_words + 1
    nodes, signatures = [], []
    for hash_idx, seed in enumerate(
        mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64))
    ):
        values = mix64(shingles ^ seed)
        nodes.append(find_cartesian_tree_nodes(values, starts, ends, rule.width))
        min_hashes = values[starts[nodes[-1][0]] + nodes[-1][2]]
        signatures.append(min_hashes // (2 * rule.hashes) * rule.hashes + hash_idx)
    nodes = np.hstack(nodes)
    signature = np.concatenate(signatures)
    order = np.lexsort((nodes[2], signature, nodes[0]))
    (text, left, anchor, right), signature = nodes[:, order], signature[order]

    shingle_keys = shingles + sizes_to_parent_indices(np.diff(text_offsets))[
        : len(shingles)
    ].astype(np.uint64)
    sorted_keys = np.sort(shingle_keys)
    anchor_keys = shingle_keys[starts[text] + anchor]
    occurrences = np.searchsorted(sorted_keys, anchor_keys, "right") - np.searchsorted(
        sorted_keys, anchor_keys
    )
    return {
        "text": text,
        "signature": signature.view(np.int64),
        "start": np.maximum(left, anchor - rule.width + 1).astype(np.int32),
        "end": (np.minimum(anchor, right - rule.width) + 1).astype(np.int32),
        "anchor": anchor.astype(np.int32),
        "ambiguous": occurrences > 1,
        "opens": mark_run_starts(text, signature),
    }


def find_covered_ranges(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, min_coverage: int
):
    """Find the ranges in each group covered by at least ``min_coverage`` intervals (interval join)."""
    starts = np.sort(group << 32 | start)
    ends = np.sort(group << 32 | end)
    starts = starts[min_coverage - 1 :]
    ends = ends[: max(0, len(ends) - min_coverage + 1)]
    starts, ends = merge_intervals(starts[starts < ends], ends[starts < ends])
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def find_candidate_ranges(
    links: ColumnArrays, rule: PassageMatchConfig
) -> ColumnArrays:
    """Find the ranges of each ``text`` and ``source`` pair where enough hash functions agree.

    A link pairs a window with the earlier ``source`` of its signature and the ``shift`` between
    their anchors. Nearby links with similar shifts are merged into one range.
    """
    columns = ("text", "source", "source_version", "shift", "start", "end")
    order = np.lexsort([links[name] for name in reversed(columns[:4])])
    text, source, version, shift, start, end = (links[name][order] for name in columns)
    group_ids = np.cumsum(
        mark_run_starts(text, source, version)
        | (np.diff(shift, prepend=0) > rule.width)
    )
    range_starts, range_ends = merge_intervals(
        group_ids << 32 | start, group_ids << 32 | (end + 2 * rule.width)
    )
    range_ids = np.searchsorted(range_starts, group_ids << 32 | start, "right") - 1
    candidate_ids = np.unique(
        find_covered_ranges(range_ids, start, end, rule.min_votes)[0]
    )

    # Links are sorted by shift, so a range's first and last links have its min and max shifts.
    range_order = np.argsort(range_ids, kind="stable")
    first = range_order[np.searchsorted(range_ids[range_order], candidate_ids)]
    last = range_order[
        np.searchsorted(range_ids[range_order], candidate_ids, "right") - 1
    ]
    start = np.maximum(
        range_starts[candidate_ids].astype(np.int32) - rule.width // 2, 0
    )
    end = range_ends[candidate_ids].astype(np.int32) - rule.width // 2
    return {
        "text": text[first],
        "start": start,
        "end": end,
        "source": source[first],
        "source_version": version[first],
        "source_start": np.maximum(start + shift[first], 0),
        "source_end": end + shift[last],
    }


def find_matching_passages(
    target_pos: np.ndarray, source_pos: np.ndarray, rule: PassageMatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the first and last shingle of each maximal match in an ``align_shingles`` result."""
    steps = np.stack([np.diff(target_pos), np.diff(source_pos)])
    is_break = (steps[1] <= 0) | (steps.max(axis=0) > rule.max_step)
    bounds = [0, *(np.flatnonzero(is_break) + 1), len(target_pos)]
    for start, end in zip(bounds, bounds[1:]):
        if end - start < rule.similarity * rule.width:
            continue
        target_run = target_pos[start:end]
        source_run = source_pos[start:end]
        # The Jaccard test "shared >= similarity * (target_len + source_len - shared)" is linear, so
        # between any two aligned shingles it reduces to a difference of prefix sums.
        prefix_sums = (1 + rule.similarity) * np.arange(
            end - start
        ) - rule.similarity * (target_run + source_run)
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
        last = (
            np.searchsorted(-suffix_max, 1 - rule.similarity - prefix_sums + 1e-6) - 1
        )
        long_enough = (
            np.minimum(target_run[last] - target_run, source_run[last] - source_run) + 1
            >= rule.width
        )
        yield from zip(
            *merge_intervals(target_run[long_enough], target_run[last[long_enough]])
        )


def find_exact_passages(
    target_pos: np.ndarray, source_pos: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return the start of each minimum-length exact match in an ``align_shingles`` result."""
    indices = np.arange(len(target_pos))
    run_ids = np.cumsum(mark_run_starts(target_pos - indices, source_pos - indices))
    end_run_ids = run_ids[rule.width - 1 :]
    return target_pos[np.flatnonzero(run_ids[: len(end_run_ids)] == end_run_ids)]


def align_shingles(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source positions of equal shingles.

    A shingle that repeats in the source is aligned using the shifts of its unique neighbours.
    """
    values, first_pos, counts = np.unique(source, return_index=True, return_counts=True)
    value_idx = np.minimum(np.searchsorted(values, target), len(values) - 1)
    target_pos = np.flatnonzero(values[value_idx] == target)
    unique_pos = target_pos[counts[value_idx[target_pos]] == 1]
    if len(unique_pos) in (0, len(target_pos)):
        return unique_pos, first_pos[value_idx[unique_pos]]
    shifts = first_pos[value_idx[unique_pos]] - unique_pos
    source_pos = np.full(len(target_pos), -1)
    for neighbour_idx in (
        np.searchsorted(unique_pos, target_pos),
        np.searchsorted(unique_pos, target_pos, "right") - 1,
    ):
        candidate_pos = target_pos + shifts.take(neighbour_idx, mode="clip")
        in_bounds = (candidate_pos >= 0) & (candidate_pos < len(source))
        source_pos = np.where(
            in_bounds & (source.take(candidate_pos, mode="clip") == target[target_pos]),
            candidate_pos,
            source_pos,
        )
    return target_pos[source_pos >= 0], source_pos[source_pos >= 0]

"""Vectorized ``align_shingles`` and ``find_matching_passages`` for one query text and many sources.

Near-duplicates share long runs of consecutive shingles. Bitsets of sources identify where the runs
start and end, so only those boundaries need to be examined.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    mark_run_starts,
    merge_intervals,
    sizes_to_parent_indices,
)
from tickloom.llm.compact_windows import PassageMatchConfig

# Sentinel positions for a shingle that is absent from a source or occurs in it more than once.
_MISSING, _REPEATED = -1, -2


class Alignments:
    """Runs of shared shingles in a matrix with a row per source and a column per query shingle.

    The matrix has ``size`` columns, and cells are flat indices into it. Each run spans its
    ``first_cells`` to ``last_cells`` entry inclusive and begins at its ``source_starts`` entry in
    the source. ``tangles`` holds the ambiguous cells: those where a row's source position does not
    increase, plus the ``unresolved_cells`` of repeated shingles.
    """

    def __init__(
        self,
        size: int,
        first_cells,
        last_cells,
        source_starts,
        unresolved_cells: np.ndarray | None = None,
    ):
        self.size = size
        self._first = first_cells
        self._last = last_cells
        self._there = source_starts
        self._opens_row = mark_run_starts(first_cells // size)
        self._steps = (
            source_starts[1:] - (source_starts + last_cells - first_cells)[:-1]
        )
        out_of_order = first_cells[1:][(self._steps <= 0) & ~self._opens_row[1:]]
        self.tangles = (
            out_of_order
            if unresolved_cells is None
            else np.sort(np.append(out_of_order, unresolved_cells))
        )
        self.has_repeats = unresolved_cells is not None or len(out_of_order) > 0

    def places(self, cells: np.ndarray) -> np.ndarray:
        """Return the source position of each cell's shingle, or -1 if it is not aligned."""
        if not len(self._first):
            return np.full(len(cells), _MISSING)
        run_idx = self._first.searchsorted(cells, "right") - 1
        in_run = (run_idx >= 0) & (cells <= self._last[run_idx])
        return np.where(
            in_run, self._there[run_idx] + cells - self._first[run_idx], _MISSING
        )

    def matched(self, rule: PassageMatchConfig) -> np.ndarray:
        """Return a mask of query words inside a match. Maximal matches consist of whole runs."""
        first_cells = self._first
        last_cells = self._last
        source_starts = self._there
        word_mask = np.zeros(self.size, bool)
        if not len(first_cells):
            return word_mask
        query_steps = first_cells[1:] - last_cells[:-1]
        source_steps = self._steps
        is_break = self._opens_row.copy()
        is_break[1:] |= (source_steps <= 0) | (
            np.maximum(query_steps, source_steps) > rule.max_step
        )

        # Shared shingles add to the score and unshared ones are penalized. The penalty for a break
        # exceeds the total score on its two sides, so no match can span it.
        run_scores = (1 - rule.similarity) * (last_cells - first_cells + 1)
        penalties = np.append(0.0, rule.similarity * (query_steps + source_steps - 2))
        chain_scores = np.add.reduceat(run_scores, np.flatnonzero(is_break))
        penalties[is_break] = chain_scores + np.append(0, chain_scores[:-1]) + 1
        cum_scores = np.cumsum(run_scores - penalties)
        suffix_max = np.maximum.accumulate(cum_scores[::-1])[::-1]
        end_runs = np.searchsorted(-suffix_max, run_scores - cum_scores + 1e-6) - 1
        match_lengths = (
            np.minimum(
                last_cells[end_runs] - first_cells,
                (source_starts + last_cells - first_cells)[end_runs] - source_starts,
            )
            + 1
        )
        is_match = match_lengths >= rule.width
        for start, end in zip(
            *merge_intervals(
                first_cells[is_match] % self.size,
                last_cells[end_runs[is_match]] % self.size,
            )
        ):
            word_mask[start : end + rule.shingle_words] = True
        return word_mask


class Aligner:
    """Aligns ranges of the excerpts that start at ``offsets``. A zero shingle hash is padding."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._shingles = np.append(shingles, np.uint64(0))
        self._index = np.sort(
            self._shingles << 32 | np.arange(len(shingles) + 1, dtype=np.uint64)
        )
        order = self._index.astype(np.uint32).astype(np.int64)
        shingle_ids = np.cumsum(mark_run_starts(self._index >> 32)) - 1
        self._numbers = np.empty_like(order)
        self._slots = np.zeros(shingle_ids[-1] + 1, np.int32)
        self._numbers[order] = shingle_ids

        padding_end = shingle_ids.searchsorted(1)
        order = order[padding_end:]
        shingle_ids = shingle_ids[padding_end:]
        excerpt_ids = sizes_to_parent_indices(np.diff(offsets))[order]
        next_ids = self._numbers[order + 1]
        self._successors = np.zeros_like(self._slots)
        self._successors[shingle_ids] = next_ids
        is_first = mark_run_starts(shingle_ids, excerpt_ids)
        is_unique = is_first & np.roll(is_first, -1)
        has_successor = is_unique & (next_ids == self._successors[shingle_ids])

        # Three bitsets per shingle: excerpts that contain it exactly once, the subset of those
        # where its recorded successor follows it, and excerpts that contain it more than once.
        bitset_bytes = len(offsets) // 8 + 1
        self._holders = np.zeros((3, len(self._slots), bitset_bytes), np.uint8)
        byte_idx = shingle_ids * bitset_bytes + (excerpt_ids >> 3)
        bit_mask = (128 >> (excerpt_ids & 7)).astype(np.uint8)
        for bits, is_member in zip(
            self._holders, (is_unique, has_successor, is_first & ~is_unique)
        ):
            np.add.at(bits.ravel(), byte_idx, bit_mask * is_member)

    def wording(self, start: int, end: int) -> bytes:
        return self._shingles[start:end].tobytes()

    def with_excerpts(self, start: int, end: int, source_ids: np.ndarray) -> Alignments:
        """Align the query range with whole excerpts, using each excerpt's index as its row."""
        query_ids = self._numbers[start:end]
        size = end - start
        source_mask = np.zeros(8 * self._holders.shape[2], bool)
        source_mask[source_ids] = True
        unique_bits, successor_bits, repeated_bits = self._holders.take(
            query_ids, axis=1
        ) & np.packbits(source_mask)
        continues_run = np.zeros((size + 1, unique_bits.shape[1]), np.uint8)
        continues_run[1:-1] = successor_bits[:-1] & unique_bits[1:]
        continues_run[1:-1][self._successors[query_ids[:-1]] != query_ids[1:]] = 0
        cols, rows = _find_set_bits(unique_bits & ~continues_run[:-1])
        keys = self._shingles[start + cols] << 32 | self._offsets[rows].astype(
            np.uint64
        )
        source_starts = (
            self._index[self._index.searchsorted(keys)]
            .astype(np.uint32)
            .astype(np.int64)
        )
        first_cells = rows * size + cols
        order = np.argsort(first_cells)
        last_cells, repeated_cells = (
            np.sort(rows * size + cols)
            for cols, rows in map(
                _find_set_bits, (unique_bits & ~continues_run[1:], repeated_bits)
            )
        )
        runs = (first_cells[order], last_cells, source_starts[order])
        bounds = self._offsets
        return self._resolved(
            start, size, runs, repeated_cells, bounds[:-1], bounds[1:]
        )

    def with_ranges(
        self, start: int, end: int, range_starts: np.ndarray, rule: PassageMatchConfig
    ) -> Alignments | None:
        """Align the query with equal-length ranges; return None if none overlap enough to match."""
        if not len(range_starts):
            return None
        query_ids = self._numbers[start:end]
        size = end - start
        # Identical ranges align identically, so sort by a weighted sum to deduplicate them.
        range_shingles = sliding_window_view(self._numbers, size)[range_starts]
        order = np.argsort(range_shingles @ np.arange(1, size + 1))
        range_shingles = range_shingles[order]
        is_distinct = np.append(
            True, (range_shingles[1:] != range_shingles[:-1]).any(axis=1)
        )
        range_starts = range_starts[order[is_distinct]]
        # Padding and shingles that are absent from the query map to slot 0.
        self._slots[query_ids], self._slots[0] = np.arange(1, size + 1), 0
        source_slots = self._slots.take(range_shingles[is_distinct])
        query_slots = self._slots[query_ids]
        self._slots[query_ids] = 0
        candidates = np.flatnonzero(
            np.count_nonzero(source_slots, axis=1) >= rule.similarity * rule.width
        )
        if not len(candidates):
            return None
        cells = source_slots[candidates] + np.arange(len(candidates))[:, None] * (
            size + 1
        )
        source_positions = range_starts[candidates, None] + np.arange(size)
        positions = np.full((len(candidates), size + 1), _MISSING)
        positions.ravel()[cells] = source_positions
        positions.ravel()[cells[positions.take(cells) != source_positions]] = _REPEATED
        positions[:, 0] = _MISSING
        positions = positions.take(query_slots, axis=1)
        is_boundary = np.ones((len(candidates), size + 1), bool)
        is_boundary[:, 1:-1] = (positions[:, :-1] < 0) | (np.diff(positions) != 1)
        first_cells, last_cells = (
            np.flatnonzero((positions >= 0) & mask)
            for mask in (is_boundary[:, :-1], is_boundary[:, 1:])
        )
        runs = (first_cells, last_cells, positions.take(first_cells))
        repeated_cells = np.flatnonzero(positions == _REPEATED)
        return self._resolved(
            start,
            size,
            runs,
            repeated_cells,
            range_starts[candidates],
            range_starts[candidates] + size,
        )

    def _resolved(
        self, start: int, size: int, runs, repeated_cells, range_starts, range_ends
    ) -> Alignments:
        """Combine runs of unique shingles with the repeats that line up with a neighboring run."""
        first_cells, last_cells, source_starts = runs
        if not len(repeated_cells) or not len(first_cells):
            return Alignments(
                size, *runs, repeated_cells if len(repeated_cells) else None
            )
        (rows, cols), next_run = np.divmod(
            repeated_cells, size
        ), first_cells.searchsorted(repeated_cells)
        positions = np.full(len(repeated_cells), _MISSING)
        for run_idx in (
            np.minimum(next_run, len(first_cells) - 1),
            np.maximum(next_run - 1, 0),
        ):
            expected_pos = (
                source_starts[run_idx] + repeated_cells - first_cells[run_idx]
            )
            is_valid = (
                (first_cells[run_idx] // size == rows)
                & (range_starts[rows] <= expected_pos)
                & (expected_pos < range_ends[rows])
            )
            is_valid &= (
                self._shingles.take(expected_pos, mode="clip")
                == self._shingles[start + cols]
            )
            positions[is_valid] = expected_pos[is_valid]
        cells = repeated_cells[positions >= 0]
        resolved_pos = positions[positions >= 0]
        is_run_start = mark_run_starts(
            cells // size, cells - resolved_pos, cells - np.arange(len(cells))
        )
        runs = np.hstack(
            [
                runs,
                (
                    cells[is_run_start],
                    cells[np.roll(is_run_start, -1)],
                    resolved_pos[is_run_start],
                ),
            ]
        )
        order = np.argsort(runs[0], kind="stable")
        return Alignments(
            size, *runs.take(order, axis=1), repeated_cells[positions < 0]
        )


def _find_set_bits(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits in a packed bit matrix."""
    byte_idx = np.flatnonzero(bits > 0)
    bit_idx = np.flatnonzero(np.unpackbits(bits.take(byte_idx)).view(bool))
    return np.divmod(byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7), 8 * bits.shape[1])

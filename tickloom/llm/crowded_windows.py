"""NumPy routines for comparing a window with every earlier document that shares its signature.

A window is crowded if more than two windows share its signature. In that case the earliest, its
``leader``, is not necessarily its source. A window's context is the shingles around its anchor.
Neighbouring windows with the same leader are grouped into one zero-padded excerpt that contains
all of their contexts.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.alignments import Aligner, Alignments
from tickloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    mark_run_starts,
    merge_intervals,
    ranges,
)
from tickloom.llm.compact_windows import (
    ColumnArrays,
    PassageMatchConfig,
    find_covered_ranges,
)

# A shingle, the first document containing it, and the last one containing it near a retained word.
OCCURRENCE_DTYPE = np.dtype(
    [("shingle", np.int64), ("first", np.int64), ("last", np.int64)]
)

# Sources are aligned with a text in batches, sized so the alignment table has about this many cells.
_MAX_CELLS = 1 << 20


class Excerpts(NamedTuple):
    """Concatenated excerpts of several texts. Positions are relative to the start of the first."""

    docs: np.ndarray
    offsets: np.ndarray  # start of each excerpt, followed by the end of the last
    shingles: np.ndarray
    uncut: np.ndarray  # whether the word at each position is retained (not yet removed)
    verified: np.ndarray  # whether the word is known to match a source
    windows: ColumnArrays  # excerpt, signature, start, end and anchor of each window


def find_hot_windows(links: ColumnArrays, rule: PassageMatchConfig) -> ColumnArrays:
    """Find the crowded links with a passage that shares enough MinHash values with other texts.

    The links are grouped into the ``windows`` of excerpts, with anchors in ``[start, end)``.
    A match can extend over the whole run of shared windows, from ``run_start`` to ``run_end``.
    """
    text, start, end = find_covered_ranges(
        links["text"], links["start"], links["end"], rule.min_votes
    )
    starts, ends = (links["text"] << 32 | links[bound] for bound in ("start", "end"))
    num_started = np.searchsorted(text << 32 | start, ends)
    is_hot = links["crowded"] & (
        num_started > np.searchsorted(text << 32 | end, starts, "right")
    )
    run_starts, run_ends = merge_intervals(starts, ends + 2 * rule.width)
    links = links | {"run": np.searchsorted(run_starts, starts, "right") - 1}
    order = np.lexsort(
        [links[name][is_hot] for name in ("signature", "anchor", "source", "run")]
    )
    links = {name: links[name][is_hot][order] for name in links}
    run = links["run"]
    leader = links["source"]
    anchor = links["anchor"]
    group_starts = np.flatnonzero(
        mark_run_starts(run, leader) | (np.diff(anchor, prepend=0) > 2 * rule.reach)
    )
    offsets = np.append(group_starts, len(run))
    windows = to_struct_array(
        **{name: links[name] for name in ("signature", "start", "end", "anchor")}
    )
    return {
        "text": links["text"][group_starts],
        "leader": leader[group_starts],
        "start": anchor[group_starts],
        "end": anchor[offsets[1:] - 1] + 1,
        "run_start": np.maximum(
            run_starts[run[group_starts]].astype(np.int32) - rule.width, 0
        ),
        "run_end": run_ends[run[group_starts]].astype(np.int32),
        "windows": to_list_array(windows, offsets),
    }


def sightings(excerpts: Excerpts) -> np.ndarray:
    """Return an ``OCCURRENCE_DTYPE`` record for each shingle position."""
    sizes = np.diff(excerpts.offsets)
    occurrences = np.empty(len(excerpts.shingles), OCCURRENCE_DTYPE)
    has_retained_words = np.logical_or.reduceat(excerpts.uncut, excerpts.offsets[:-1])
    occurrences["shingle"], occurrences["first"] = excerpts.shingles, np.repeat(
        excerpts.docs, sizes
    )
    occurrences["last"] = np.repeat(
        np.where(has_retained_words, excerpts.docs, np.iinfo(np.int64).min), sizes
    )
    return occurrences


def merge_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate occurrences by shingle, returning the merged records and each input's group index."""
    order = np.argsort(occurrences["shingle"])
    is_group_start = mark_run_starts(occurrences["shingle"][order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    merged, group_ids[order] = (
        occurrences.take(order[group_starts]),
        np.cumsum(is_group_start) - 1,
    )
    merged["first"] = np.minimum.reduceat(occurrences["first"][order], group_starts)
    merged["last"] = np.maximum.reduceat(occurrences["last"][order], group_starts)
    return merged, group_ids


def prefilter_windows(
    excerpts: Excerpts, other_occurrences: np.ndarray | None, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of candidate target windows and candidate source windows.

    A candidate target may have a retained word in a match. A window that cannot match the union of
    earlier documents cannot match any one of them, so boilerplate is pruned before pairs are
    generated. If the leader has further excerpts, ``other_occurrences`` holds their occurrences.
    """
    occurrences = sightings(excerpts)
    windows = excerpts.windows
    merged, group_ids = merge_occurrences(
        occurrences
        if other_occurrences is None
        else np.concatenate([occurrences, other_occurrences])
    )
    group_ids = group_ids[: len(occurrences)]
    docs = occurrences["first"]
    is_valid = excerpts.shingles > 0
    in_earlier_doc = is_valid & (merged["first"][group_ids] < docs)
    in_later_doc = is_valid & (merged["last"][group_ids] > docs)
    candidate_pos = np.flatnonzero(
        _is_between_shared_shingles(in_earlier_doc, rule) & excerpts.uncut
    )
    is_target = _has_enough_shared_shingles(
        in_earlier_doc, windows["anchor"], rule
    ) & _contains_any_point(candidate_pos, *_word_bounds(windows, rule))
    is_source = _has_enough_shared_shingles(in_later_doc, windows["anchor"], rule)
    if other_occurrences is None:
        is_source &= np.isin(windows["signature"], windows["signature"][is_target])
    return is_target, is_source


def compare_excerpts(
    excerpts: Excerpts, is_target: np.ndarray, rule: PassageMatchConfig
) -> Iterator[tuple[int, int, int]]:
    """Compare each target with the earlier non-target excerpts that share a signature with it.

    Yields the target's index and a range of matching words, relative to the target's start. Only
    ranges with at least one retained word are included.
    """
    docs, offsets, shingles, retained, verified, windows = excerpts
    aligner = Aligner(shingles, offsets)
    window_offsets = np.searchsorted(windows["excerpt"], range(len(offsets)))
    source_window_idx = np.flatnonzero(~is_target[windows["excerpt"]])
    source_window_idx = source_window_idx[
        np.argsort(windows["signature"][source_window_idx])
    ]
    source_signatures = windows["signature"][source_window_idx]
    for target in np.flatnonzero(is_target):
        start, end = offsets[target : target + 2]
        target_windows = {
            name: windows[name][slice(*window_offsets[target : target + 2])]
            for name in windows
        }
        target_signatures = np.unique(target_windows["signature"])
        low = source_signatures.searchsorted(target_signatures)
        high = source_signatures.searchsorted(target_signatures, "right")
        candidates = source_window_idx[ranges(low, high - low)]
        candidates = candidates[docs[windows["excerpt"][candidates]] < docs[target]]
        excerpt_ids = windows["excerpt"][candidates]
        sources = np.flatnonzero(np.bincount(excerpt_ids))
        unmatched, batch_size = np.ones(end - start, bool), max(
            1, _MAX_CELLS // (end - start)
        )
        for batch in (
            sources[i : i + batch_size] for i in range(0, len(sources), batch_size)
        ):
            alignments = aligner.with_excerpts(start, end, batch)
            unmatched &= ~alignments.matched(rule)
            pending_pos = start + np.flatnonzero(unmatched & retained[start:end])
            if not len(pending_pos):
                break
            if alignments.has_repeats:
                is_pending = _contains_any_point(
                    pending_pos, *_word_bounds(target_windows, rule)
                )
                batch_candidates = candidates[
                    (batch[0] <= excerpt_ids) & (excerpt_ids <= batch[-1])
                ]
                pending_windows = {
                    name: target_windows[name][is_pending]
                    for name in ("signature", "anchor")
                }
                source_windows = {
                    name: windows[name][batch_candidates]
                    for name in (*pending_windows, "excerpt")
                }
                unmatched &= ~_find_context_matches(
                    aligner, alignments, start, pending_windows, source_windows, rule
                )
        is_boundary = np.diff(
            ~unmatched | verified[start:end], prepend=False, append=False
        )
        word_ranges = np.flatnonzero(is_boundary).reshape(-1, 2)
        for match_start, match_end in word_ranges[
            _contains_any_point(np.flatnonzero(retained[start:end]), *word_ranges.T)
        ]:
            yield target, match_start, match_end


def _find_context_matches(
    aligner: Aligner,
    alignments: Alignments,
    target_start: int,
    target_windows: ColumnArrays,
    source_windows: ColumnArrays,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return a mask of words that match within individual window contexts.

    This is a fallback for when repeated shingles cause whole runs to be misaligned. A context that
    repeats in the target is compared with each source context only once.
    """
    matched = np.zeros(alignments.size, bool)
    for signature in np.unique(target_windows["signature"]):
        has_signature = source_windows["signature"] == signature
        anchors_by_context = defaultdict(list)
        source_anchors = source_windows["anchor"][has_signature]
        row_offsets = (
            source_windows["excerpt"][has_signature] * alignments.size - target_start
        )
        for anchor in target_windows["anchor"][
            target_windows["signature"] == signature
        ].tolist():
            anchors_by_context[aligner.wording(*_context_bounds(anchor, rule))].append(
                anchor
            )
        for anchor, *duplicates in anchors_by_context.values():
            retry_anchors = source_anchors
            cells = row_offsets + anchor
            if not duplicates:
                is_ambiguous = _contains_any_point(
                    alignments.tangles, *_context_bounds(cells, rule)
                )
                retry_anchors = source_anchors[
                    is_ambiguous | (alignments.places(cells) != source_anchors)
                ]
            if contexts := aligner.with_ranges(
                *_context_bounds(anchor, rule), retry_anchors - rule.reach, rule
            ):
                starts = np.array([anchor, *duplicates]) - rule.reach - target_start
                matched[starts[:, None] + np.flatnonzero(contexts.matched(rule))] = True
    return matched


def _context_bounds(
    anchors: np.ndarray, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    return anchors - rule.reach, anchors + rule.reach + 1


def _word_bounds(
    windows: ColumnArrays, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    return windows["start"], windows["end"] + rule.min_words - 1


def _contains_any_point(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Check whether each half-open range contains any of the sorted points."""
    return points.searchsorted(ends) > points.searchsorted(starts)


def _has_enough_shared_shingles(
    is_shared: np.ndarray, anchors: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Check whether each context's shared shingles reach the minimum count and span for a match."""
    positions = np.append(np.flatnonzero(is_shared), len(is_shared))
    low, high = positions.searchsorted(_context_bounds(anchors, rule))
    span = positions[high - 1] - positions[low] + 1
    return (high - low >= rule.similarity * rule.width) & (span >= rule.width)


def _is_between_shared_shingles(
    is_shared: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Check whether each word has a shared shingle within the allowed gap on both sides."""
    padding = np.zeros(rule.max_step - 1, bool)
    dilated = np.concatenate([padding, is_shared, padding])
    span = 1
    while step := min(span, rule.max_step - span):
        dilated = dilated[:-step] | dilated[step:]
        span = span + step
    return dilated[: len(is_shared)] & dilated[rule.max_gap_words :][: len(is_shared)]

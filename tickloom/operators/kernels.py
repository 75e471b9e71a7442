"""Vectorized kernels that run on executors, each on one batch, partition or tile of bounded size."""

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Frames = Iterator[pd.DataFrame]

# A tile of the correlation matrix is identified by its pair of symbol blocks.
TILE_KEY = ("low_block", "high_block")

# A variance below this fraction of the mean square is treated as rounding error in a constant series.
_RELATIVE_VARIANCE_TOLERANCE = 1e-13


def clip_groups(
    batches: Iterator[pa.RecordBatch], deviations: float, max_rounds: int
) -> Iterator[pa.RecordBatch]:
    """Replace each group's sorted (price, tick count) ``levels`` with sigma-clipped statistics."""
    for batch in batches:
        group_ids = np.repeat(np.arange(len(batch)), batch["levels"].value_lengths())
        price, ticks = (
            field.to_numpy() for field in batch["levels"].flatten().flatten()
        )
        rounds = np.zeros(len(batch), np.int32)
        for iteration in range(max_rounds + 1):
            count = np.bincount(group_ids, ticks)
            mean = np.bincount(group_ids, ticks * price) / count
            residual = price - mean[group_ids]
            stddev = np.sqrt(
                np.bincount(group_ids, ticks * residual**2) / np.maximum(count - 1, 1)
            )
            is_outlier = (np.abs(residual) > deviations * stddev[group_ids]) & (
                stddev[group_ids] > 0
            )
            if iteration == max_rounds or not is_outlier.any():
                break
            rounds[np.unique(group_ids[is_outlier])] += 1
            group_ids = group_ids[~is_outlier]
            price = price[~is_outlier]
            ticks = ticks[~is_outlier]
        group_sizes = np.bincount(group_ids)
        statistics = {
            "kept_ticks": count.astype(np.int64),
            "rounds": rounds,
            "avg_price": mean,
            "min_price": price[group_sizes.cumsum() - group_sizes],
            "max_price": price[group_sizes.cumsum() - 1],
        }
        passthrough_cols = {
            name: batch[name] for name in batch.column_names if name != "levels"
        }
        yield pa.record_batch(passthrough_cols | statistics)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def collapse_edges(batches: Frames) -> Frames:
    """Map each ``node`` in a partition of (``low``, ``high``) edges to its smallest ``root``."""
    endpoints = [batch[["low", "high"]].to_numpy().ravel() for batch in batches]
    if endpoints:
        codes, nodes = pd.factorize(np.concatenate(endpoints), sort=True)
        roots = label_components(len(nodes), codes[0::2], codes[1::2])
        yield pd.DataFrame({"node": nodes, "root": nodes[roots]})


def best_peers(batches: Frames, min_periods: int, places: int) -> Frames:
    """For each tile, yield each symbol's top ``places`` peers by correlation in the paired block."""
    for correlation, common_periods in _iter_tile_correlations(batches, min_periods):
        orientations = [(correlation, common_periods)]
        if not correlation.index.equals(correlation.columns):
            orientations.append((correlation.T, common_periods.T))
        for scores, periods in orientations:
            top_peers = np.argsort(-scores.to_numpy(), axis=1, kind="stable")[
                :, :places
            ]
            row = np.repeat(np.arange(len(scores)), top_peers.shape[1])
            column = top_peers.ravel()
            candidates = {
                "symbol": scores.index[row],
                "peer": scores.columns[column],
                "correlation": scores.to_numpy()[row, column],
                "common_periods": periods.to_numpy(np.int64)[row, column],
            }
            yield pd.DataFrame(candidates).dropna(subset="correlation")


def spanning_links(batches: Frames, min_periods: int, min_correlation: float) -> Frames:
    """Reduce each tile's correlated pairs to at most one edge per symbol, preserving connectivity."""
    for correlation, _ in _iter_tile_correlations(batches, min_periods):
        codes, symbols = pd.factorize(
            correlation.index.append(correlation.columns), sort=True
        )
        row, column = np.nonzero(correlation.to_numpy() >= min_correlation)
        roots = label_components(
            len(symbols), codes[row], codes[len(correlation) + column]
        )
        has_parent = roots != np.arange(len(symbols))
        yield pd.DataFrame(
            {"symbol": symbols[has_parent], "peer": symbols[roots[has_parent]]}
        )


def _iter_tile_correlations(
    batches: Frames, min_periods: int
) -> Iterator[tuple[pd.DataFrame, ...]]:
    """Yield each tile's correlation matrix and the number of common periods per symbol pair.

    Each correlation uses only the periods common to both symbols. It is NaN if there are fewer than
    ``min_periods``, if either series is constant over them, or if a symbol is paired with itself.
    """
    spans = (span for batch in batches for span in batch.itertuples())
    for blocks, tile_spans in groupby(spans, attrgetter(*TILE_KEY)):
        n, x, y, xx, yy, xy = _merge_pairwise_sums(tile_spans)
        ss_x, ss_y = xx - x**2 / n, yy - y**2 / n
        is_valid = (ss_x > _RELATIVE_VARIANCE_TOLERANCE * xx) & (
            ss_y > _RELATIVE_VARIANCE_TOLERANCE * yy
        )
        is_valid &= n >= min_periods
        if blocks[0] == blocks[1]:
            is_valid &= ~np.eye(len(n), dtype=bool)
        correlation = (xy - x * y / n) / np.sqrt((ss_x * ss_y).where(is_valid))
        yield correlation.clip(-1, 1), n


def pairwise_sums(span: pd.DataFrame) -> pd.DataFrame:
    """Sum 1, x, y, xx, yy and xy over the periods in which a symbol pair has both returns x and y.

    The input covers the symbol pairs of one tile over one span of days.
    """
    blocks = span.loc[0, list(TILE_KEY)].to_list()
    returns = _pivot_by_period(span)
    block_by_symbol = span.groupby("symbol")["block"].first()
    (x, has_x), (y, has_y) = (
        (side.fillna(0.0), side.notna().astype(float))
        for side in (
            returns[block_by_symbol == blocks[0]],
            returns[block_by_symbol == blocks[1]].T,
        )
    )
    sums = np.ravel(
        [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    )
    row = (*blocks, x.index.to_list(), y.columns.to_list(), sums)
    return pd.DataFrame([row], columns=[*TILE_KEY, "symbols", "peers", "sums"])


def _merge_pairwise_sums(spans: Iterator) -> list[pd.DataFrame]:
    """Sum the six :func:`pairwise_sums` matrices across spans, whose symbols may differ."""
    totals = []
    for span in spans:
        matrices = span.sums.reshape(6, len(span.symbols), len(span.peers))
        sums = [pd.DataFrame(matrix, span.symbols, span.peers) for matrix in matrices]
        totals = [
            total.add(partial, fill_value=0) for total, partial in zip(totals, sums)
        ] or sums
    return [total.fillna(0.0) for total in totals]


def _pivot_by_period(daily: pd.DataFrame) -> pd.DataFrame:
    """Pivot daily return lists into a matrix of sorted symbols by period, with NaN where missing."""
    rows, symbols = pd.factorize(daily["symbol"], sort=True)
    columns, periods = pd.factorize(np.concatenate(daily["periods"].to_list()))
    returns = np.full((len(symbols), len(periods)), np.nan)
    returns[rows.repeat(daily["periods"].map(len)), columns] = np.concatenate(
        daily["returns"].array
    )
    return pd.DataFrame(returns, symbols)

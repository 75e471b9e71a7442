"""Benchmark decontamination using pigeonhole filtering and edit distance.

An item that allows ``k`` word edits is split into ``k + 1`` pieces, so any match must contain at
least one piece unchanged. Documents are scanned for those pieces, and the words around each hit are
verified with Myers' bit-parallel edit distance. The corpus is shuffled only if the items or the
leaks are too large to broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tickloom.llm.arrays import (
    merge_intervals,
    sizes_to_parent_indices,
    ranges,
    chunk_by_size,
)
from tickloom.llm.columns import (
    CHUNK_SIZE,
    ArrowTransform,
    apply_in_chunks,
    document_key,
    alias_columns,
    pack_rows,
    iter_chunk_slices,
    unpack_rows,
)
from tickloom.llm.words import (
    LETTERS_AND_DIGITS,
    WordTokenizer,
    TokenizedTexts,
    rolling_hashes,
)
from tickloom.operators.joins import skew_join_with_counts, lookup_join
from tickloom.session import checkpoint_df, checkpoint_with_shuffle_cleanup

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 5

# Broadcast threshold for the total size of the items. Larger sets use a distributed join.
BLOCK_BYTES = 8 * 1024 * 1024

# Number of high hash bits indexing the Bloom filter (8 MB) that drops most n-grams before that join.
_BLOOM_HASH_BITS = 26

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "edits": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_VERIFIED_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int64(), "leaks": _LEAKS_TYPE}
)

Batches = Iterator[pa.RecordBatch]


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and the sorted ``leaks`` of ``items`` (item_id, text) to every row.

    A text leaks an item if it contains a span whose word-level edit distance to the item
    (insertions, deletions and substitutions) is at most ``error_rate`` times the item's word count.
    Case, whitespace and punctuation are ignored. Each leak holds the ``item_id``, the minimum
    ``edits``, and the code point range ``[start, end)`` of the first span with that distance.

    Items with null text are ignored, as are items shorter than ``min_item_words`` words, which
    occur in ordinary prose by chance. Items are deduplicated, and a null ``item_id`` is reported as
    null. Null and empty texts are clean. Each row is evaluated on its own text, regardless of id.
    """
    contaminated_df = _find_contaminated_docs(
        docs, items, error_rate, min_item_words, block_bytes
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, **document_key()),
            contaminated_df,
            list(document_key()),
            "left",
        ),
        contaminated=col("leaks").isNotNull(),
        leaks=coalesce("leaks", array()),
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``mark_leaks`` would flag as contaminated, leaving the rest unchanged."""
    join_keys = document_key()
    contaminated_df = _find_contaminated_docs(
        docs, items, error_rate, min_item_words, block_bytes
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, **join_keys),
            contaminated_df.select(*join_keys),
            list(join_keys),
            "anti",
        )
    )


def _find_contaminated_docs(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_item_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return the key and ``leaks`` of each contaminated document."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.select(F.sum(octet_length("text") + 8)).first()[0] or 1
    index = partial(_PieceIndex, error_rate=error_rate, min_words=min_item_words)
    key_cols = document_key()
    texts = docs.select(*alias_columns(key_cols), "text")
    if total_bytes <= block_bytes:
        piece_index = index(items.toArrow(), WordTokenizer(LETTERS_AND_DIGITS))
        leaks_col = apply_in_chunks(
            "text",
            partial(_make_leak_scanner, piece_index),
            from_arrow_type(_LEAKS_TYPE),
        )
        leaks_df = texts.select(*key_cols, explode(leaks_col).alias("leak"))
    else:
        joined_df = _find_leaks_by_join(texts, items, index, block_bytes)
        leaks_df = joined_df.select(*key_cols, explode("leaks").alias("leak"))
    return checkpoint_df(
        leaks_df.groupBy(*key_cols).agg(sort_array(collect_set("leak")).alias("leaks"))
    )


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, index: Callable, block_bytes: int
) -> DataFrame:
    """Find ``leaks`` with a join, returning one row per document and block of candidate items."""
    key_cols = list(document_key())
    items = checkpoint_with_shuffle_cleanup(
        items.withColumn("item", xxhash64("item_id", "text"))
    )
    candidates = checkpoint_with_shuffle_cleanup(
        _find_candidate_pairs(texts, items, index)
    )
    row_bytes = octet_length("text") + 8
    block_id = floor(
        F.sum(row_bytes).over(Window.partitionBy(*key_cols).orderBy("item"))
        / block_bytes
    )
    return (
        skew_join_with_counts(
            candidates, items, candidates.groupBy("item").count(), F.hash(*key_cols)
        )
        .withColumn("block", block_id)
        .groupBy(*key_cols, "block")
        .agg(
            collect_list(struct("item_id", "text")).alias("items"),
            F.sum(row_bytes).alias("size"),
        )
        .join(texts.dropDuplicates(key_cols), key_cols)
        .withColumn("size", col("size") + row_bytes)
        .mapInArrow(
            partial(_verify_candidates, index=index),
            from_arrow_schema(_VERIFIED_SCHEMA),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, index: Callable
) -> DataFrame:
    """Return the distinct (document key, ``item``) pairs that share at least one piece."""
    key_cols = list(document_key())
    pieces = items.mapInArrow(
        partial(_hash_item_pieces, index=index), "item long, piece long, length long"
    )
    pieces = checkpoint_with_shuffle_cleanup(pieces)
    lengths = [row.length for row in pieces.select("length").distinct().collect()]
    hash_ngrams = partial(
        _hash_document_ngrams, lengths=lengths, sieve=_build_bloom_filter(pieces)
    )
    ngrams = checkpoint_with_shuffle_cleanup(
        texts.mapInArrow(hash_ngrams, "doc long, version long, piece long").distinct()
    )
    hits = skew_join_with_counts(
        ngrams, pieces, ngrams.groupBy("piece").count(), F.hash(*key_cols)
    )
    return hits.select(*key_cols, "item").distinct()


def _build_bloom_filter(pieces: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the high bits of each piece hash, packed into 64-bit cells."""
    prefix_sql = f"shiftrightunsigned(piece, {64 - _BLOOM_HASH_BITS})"
    bits = expr(f"bit_or(shiftleft(1L, int({prefix_sql} % 64)))").alias("bits")
    cells = (
        pieces.groupBy(expr(f"{prefix_sql} div 64").alias("cell")).agg(bits).toArrow()
    )
    bitmap = np.zeros(2**_BLOOM_HASH_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _hash_item_pieces(batches: Batches, index: Callable) -> Batches:
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    for items in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        piece_index = index(pa.table(items), tokenizer)
        yield pa.record_batch(
            {
                "item": items["item"].take(piece_index.item),
                "piece": piece_index.keys.view(np.int64),
                "length": piece_index.length,
            }
        )


def _hash_document_ngrams(
    batches: Batches, lengths: list[int], sieve: np.ndarray
) -> Batches:
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = tokenizer.split(rows["text"])
        hashes = words.hashes()
        text_idx = sizes_to_parent_indices(np.diff(words.firsts))
        for length in lengths:
            ngram_hashes = rolling_hashes(hashes, length)
            prefixes = ngram_hashes >> (64 - _BLOOM_HASH_BITS)
            positions = np.flatnonzero(sieve[prefixes >> 6] >> (prefixes & 63) & 1)
            positions = positions[
                text_idx[positions] == text_idx[positions + length - 1]
            ]
            keys = rows.drop_columns("text").take(text_idx[positions])
            yield keys.append_column(
                "piece", pa.array(ngram_hashes[positions].view(np.int64))
            )


def _verify_candidates(batches: Batches, index: Callable) -> Batches:
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    for batch in batches:
        for chunk in chunk_by_size(batch["size"].to_numpy(), CHUNK_SIZE):
            rows = batch[chunk]
            items = pa.Table.from_struct_array(rows["items"].flatten())
            distinct_items = items.group_by(
                items.column_names, use_threads=False
            ).aggregate([])
            leaks = index(distinct_items, tokenizer).leaks(
                tokenizer.split(rows["text"])
            )
            yield rows.select(["doc", "version"]).append_column(
                "leaks", pa.array(leaks, _LEAKS_TYPE)
            )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm: each column of the distance matrix is stored as two bit vectors, marking
    its positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns
    of any length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos | eq_mask) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        horiz_pos = horiz_pos << 1 & full_mask
        vert_pos = horiz_neg << 1 & full_mask | full_mask ^ (diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
        if distance < best[0]:
            best = (distance, end)
    return best


class _PieceIndex:
    """Index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(
        self,
        items: pa.Table,
        tokenizer: WordTokenizer,
        error_rate: float,
        min_words: int,
    ):
        words = tokenizer.split(items["text"].combine_chunks())
        self.ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.firsts = words.firsts
        self.sizes = np.diff(words.firsts)
        self.budgets = (self.sizes * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.where(self.sizes >= max(min_words, 1), self.budgets + 1, 0)
        item_idx = sizes_to_parent_indices(piece_counts)
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        start, end = (
            (piece_idx + step) * self.sizes[item_idx] // piece_counts[item_idx]
            for step in (0, 1)
        )
        self.lengths = np.unique(end - start).tolist()
        keys = np.zeros(len(item_idx), np.uint64)
        for length in self.lengths:
            has_length = end - start == length
            keys[has_length] = rolling_hashes(self.hashes, length)[
                self.firsts[item_idx[has_length]] + start[has_length]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.item = item_idx[order]
        self.place = start[order]
        self.length = (end - start)[order]

        # A lookup table on the keys' high bits rejects most n-grams without a binary search.
        self.shift = 60 - len(keys).bit_length()
        self.possible = np.zeros(1 << (64 - self.shift), bool)
        self.possible[keys >> self.shift] = True

    def leaks(self, words: TokenizedTexts) -> list[list[dict]]:
        """Return the best match of every leaked item for each text."""
        hashes = words.hashes()
        best_matches = [{} for _ in words.firsts[1:]]
        for text_idx, item_idx, start, end in self._surroundings(hashes, words.firsts):
            pattern = self.hashes[
                self.firsts[item_idx] : self.firsts[item_idx + 1]
            ].tolist()
            span = hashes[start:end].tolist()
            edits, match_end = find_best_match_end(pattern, span)
            if edits < best_matches[text_idx].get(item_idx, {}).get(
                "edits", self.budgets[item_idx] + 1
            ):
                _, length = find_best_match_end(pattern[::-1], span[:match_end][::-1])
                best_matches[text_idx][item_idx] = {
                    "item_id": self.ids[item_idx],
                    "edits": edits,
                    "start": words.starts[start + match_end - length]
                    - words.origins[text_idx],
                    "end": words.ends[start + match_end - 1] - words.origins[text_idx],
                }
        return [list(matches.values()) for matches in best_matches]

    def _surroundings(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the disjoint candidate word ranges around piece hits for each text and item."""
        hits = [np.empty(0, np.int64)]
        pieces = [np.empty(0, np.int64)]
        for length in self.lengths:
            ngram_hashes = rolling_hashes(hashes, length)
            positions = np.flatnonzero(self.possible[ngram_hashes >> self.shift])
            low, high = (
                np.searchsorted(self.keys, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.repeat(positions, high - low))
            pieces.append(ranges(low, high - low))
        hit_pos = np.concatenate(hits)
        piece_idx = np.concatenate(pieces)
        text_idx = np.searchsorted(text_offsets, hit_pos, "right") - 1
        item_idx = self.item[piece_idx]
        expected_start = hit_pos - self.place[piece_idx]
        max_edits = self.budgets[item_idx]
        start = np.maximum(expected_start - max_edits, text_offsets[text_idx])
        end = np.minimum(
            expected_start + self.sizes[item_idx] + max_edits,
            text_offsets[text_idx + 1],
        )
        pairs, pair_idx = np.unique(text_idx << 32 | item_idx, return_inverse=True)
        for start, end in zip(
            *merge_intervals(pair_idx << 32 | start, pair_idx << 32 | end)
        ):
            yield *divmod(pairs[start >> 32], 2**32), start % 2**32, end % 2**32


def _make_leak_scanner(pieces: _PieceIndex) -> ArrowTransform:
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    return lambda texts: pa.array(pieces.leaks(tokenizer.split(texts)), _LEAKS_TYPE)

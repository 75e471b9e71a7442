"""Byte-level BPE encoding and decoding with a pair occurrence index.

Each task concatenates the distinct pre-tokenized pieces of its texts and indexes the positions of
every mergeable pair. It then applies the merges in ascending rank order, each to all its positions
at once, and adds the newly formed pairs to the index by rank. No shuffle is required.
"""

import heapq
import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    mark_run_starts,
    sizes_to_offsets,
    ranges,
)
from tickloom.llm.columns import apply_in_chunks, iter_chunk_slices, with_struct_fields
from tickloom.llm.pieces import build_character_classes, pretokenize

# Partitions are indexed in chunks of this many bytes of text to bound task memory.
INDEX_BYTES = 4 * 1024 * 1024

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NONE = -1


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, loaded from its ``tokenizer.json``."""

    def __init__(self, description: dict):
        _validate_byte_level_config(description)
        token_to_id = description["model"]["vocab"]
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        self.byte_ids = np.array(
            [token_to_id[c] for c in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self.kinds = build_character_classes()
        self.special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        regular_tokens = (token for token in token_to_id if token not in self.special)
        id_to_bytes = {
            token_to_id[token]: bytes(map(char_to_byte.get, token))
            for token in regular_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        # The last entry is an empty placeholder for all unknown ids.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.sizes = np.array([len(value) for value in token_bytes])
        self.offsets = sizes_to_offsets(self.sizes)

        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        )
        rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ]
        self.merges = np.array(rules, np.int64).reshape(-1, 3)
        pair_keys = np.append(
            self.merges[:, 0] << 32 | self.merges[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = pair_keys[self._ranks]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file on the submitting machine; the vocabulary is serialized with the tasks."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], _NONE)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    special_tokens: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Encode each ``text`` in full, adding the ``token_ids`` and ``n_tokens`` columns.

    No extra tokens are inserted. Special token strings are encoded as their special token unless
    ``special_tokens`` is false. Rows are encoded independently, and null text is treated as empty.
    ``verify`` also decodes the ids in the same worker and adds a ``round_trip`` column indicating
    whether the result equals the input text.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        fields = _encode(texts, vocabulary, special_tokens)
        if verify:
            ids = fields["token_ids"]
            decoded = pa.concat_arrays(
                [_decode(ids[chunk], vocabulary) for chunk in iter_chunk_slices(ids)]
            )
            fields["round_trip"] = pc.equal(decoded, texts.fill_null(""))
        return to_struct_array(**fields)

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs_df, apply_in_chunks("text", lambda: encode_chunk, schema, INDEX_BYTES)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    texts = apply_in_chunks(
        "token_ids", lambda: partial(_decode, vocabulary=vocabulary), "string"
    )
    return df.withColumn("decoded", texts)


class _PairIndex:
    """A doubly linked list of all pieces' tokens, with pair positions indexed by merge rank."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        self.tokens, self.vocabulary = tokens, vocabulary
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> None:
        tokens = self.tokens
        prev_pos = self.before
        next_pos = self.after
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = self.vocabulary.merges[rank].tolist()
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._leftmost_of_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            tokens[positions], tokens[right_positions] = merged, _NONE
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            self._file(np.concatenate([prev_pos[positions], positions]))

    def _leftmost_of_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Select every other pair in a run of identical tokens so that merges do not overlap."""
        indices = np.arange(len(positions))
        overlaps_prev = np.append(False, self.after[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2
            == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions. Stale entries are skipped when merging."""
        ranks = self.vocabulary.ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
                self.positions[rank] = []
            self.positions[rank].append(positions[start:end])


def _encode(texts: pa.Array, vocabulary: Vocabulary, special_tokens: bool) -> dict:
    allowed_special = list(vocabulary.special) if special_tokens else []
    piece_chunks = [
        pretokenize(texts[chunk], vocabulary.kinds, allowed_special)
        for chunk in iter_chunk_slices(texts)
    ]
    pieces = pa.concat_arrays(piece_chunks)
    dict_encoded = pieces.flatten().dictionary_encode()
    ids, offsets = _encode_pieces(dict_encoded.dictionary, vocabulary, allowed_special)
    piece_indices = dict_encoded.indices.to_numpy()
    row_offsets = sizes_to_offsets(np.diff(offsets)[piece_indices])[
        pieces.offsets.to_numpy()
    ]
    token_ids = to_list_array(ids, offsets).take(piece_indices).flatten()
    return {
        "token_ids": to_list_array(token_ids, row_offsets),
        "n_tokens": np.diff(row_offsets),
    }


def _encode_pieces(
    pieces: pa.StringArray, vocabulary: Vocabulary, allowed_special: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all pieces and the offsets that delimit each piece."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
    data = np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
    tokens = np.insert(vocabulary.byte_ids[data], offsets, _NONE)
    boundaries = offsets + np.arange(len(offsets))
    for token in allowed_special:
        if (piece_idx := pieces.index(token).as_py()) >= 0:
            tokens[boundaries[piece_idx] : boundaries[piece_idx + 1]] = _NONE
            tokens[boundaries[piece_idx] + 1] = vocabulary.special[token]
    _PairIndex(tokens, vocabulary).merge_all()
    valid_positions = np.flatnonzero(tokens != _NONE)
    return tokens[valid_positions], np.searchsorted(valid_positions, boundaries)


def _decode(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.sizes) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    sizes = vocabulary.sizes[ids]
    data = vocabulary.bytes[ranges(vocabulary.offsets[ids], sizes)].tobytes()
    row_offsets = sizes_to_offsets(sizes)[
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    return pa.array(
        [
            data[start:end].decode(errors="replace")
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
    )


def _validate_byte_level_config(description: dict) -> None:
    """Reject tokenizer options that would produce different tokens than this implementation."""
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")

r"""Pre-tokenization for byte-level BPE: split texts into pieces that token merges cannot cross.

Pieces are the matches of this pattern, computed for a batch of texts using character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import to_list_array, sizes_to_offsets, ranges
from tickloom.llm.words import all_characters, code_points, members, decode_strings

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = all_characters()
    char_array = _split_at_offsets(characters, np.arange(len(characters) + 1))
    masks = (
        pc.utf8_is_alpha(char_array),
        pc.utf8_is_numeric(char_array),
        members(r"\s", characters),
    )
    return np.select(
        list(map(np.asarray, masks)), [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype("u1")


def pretokenize(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Sequence[str]
) -> pa.ListArray:
    """Split each text into pieces, keeping each special token as a single piece."""
    escaped_tokens = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
    split_texts = [special_pattern.split(text) for text in decode_strings(texts)]
    segments = [segment for text in split_texts for segment in text]
    segment_offsets = sizes_to_offsets([len(segment) for segment in segments])
    joined = "".join(segments)

    is_start = _mark_piece_starts(
        code_points(joined + "\0\0"), segment_offsets, class_table
    )
    special_idx = np.flatnonzero(
        [i % 2 for text in split_texts for i in range(len(text))]
    )
    is_start[
        ranges(
            segment_offsets[special_idx] + 1, np.diff(segment_offsets)[special_idx] - 1
        )
    ] = False
    piece_offsets = np.flatnonzero(is_start[: len(joined) + 1])
    text_offsets = segment_offsets[
        sizes_to_offsets([len(text) for text in split_texts])
    ]
    return to_list_array(
        _split_at_offsets(joined, piece_offsets),
        np.searchsorted(piece_offsets, text_offsets),
    )


def _mark_piece_starts(
    char_codes: np.ndarray, segment_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where pieces start. Pieces never cross a segment boundary."""
    char_classes = class_table.take(char_codes)
    is_boundary = np.zeros(len(char_codes), bool)
    is_boundary[segment_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace before a word, and attach it to the word if it is a plain space.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (char_codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (char_codes[positions + offset] == ord(letter))
                & ~is_boundary[positions + offset]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _split_at_offsets(text: str, char_offsets: np.ndarray) -> pa.StringArray:
    """Return the substrings between consecutive character offsets."""
    data = text.encode() + b"\0"
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    byte_offsets = character_starts[char_offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(char_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )

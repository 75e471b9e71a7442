"""Vectorised word tokenization and hashing over arrays of Unicode code points."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tickloom.llm.arrays import sizes_to_offsets, mix64

# Regex character classes that define which characters can form a word.
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NON_SPACE = r"\S"

# These scripts are written without spaces, so each character is treated as a word.
_CJK_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_FIRST_CJK_CODE_POINT = 0x2E80

# The base of polynomial hashes modulo 2**64: the odd number nearest to 2**64 / golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, concatenated with a zero delimiter before and after each."""

    points: np.ndarray  # lowercased code points; zero for non-word characters
    origins: np.ndarray  # start offset of each text in points, plus a final end offset
    starts: np.ndarray
    ends: np.ndarray
    firsts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        size = len(self.points)
        powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        sums = np.add.reduceat(powers * self.points, self.starts)
        return mix64(sums * powers[size - self.starts] * pow(HASH_BASE, -size, 2**64))


class WordTokenizer:
    """Splits texts into lowercased runs of ``alphabet`` characters, treating null as empty."""

    def __init__(self, alphabet: str):
        characters = all_characters()
        lowercase_points = code_points(pc.utf8_lower(characters).as_py())
        self._folded = np.where(members(alphabet, characters), lowercase_points, 0)
        self._unspaced = members(_CJK_PATTERN, characters)

    def fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points (``points``) and text offsets (``origins``)."""
        strings = decode_strings(texts)
        points = self._folded.take(code_points("\0".join(["", *strings, ""])))
        return points, sizes_to_offsets([len(text) + 1 for text in strings]) + 1

    def split(self, texts: pa.Array) -> TokenizedTexts:
        points, text_offsets = self.fold(texts)
        is_word_char = points > 0
        same_word = is_word_char[:-1] & is_word_char[1:]
        if points.max() >= _FIRST_CJK_CODE_POINT:
            is_cjk = self._unspaced.take(points)
            same_word &= ~(is_cjk[:-1] | is_cjk[1:])
        starts = np.flatnonzero(is_word_char[1:] & ~same_word) + 1
        ends = np.flatnonzero(is_word_char[:-1] & ~same_word) + 1
        return TokenizedTexts(
            points, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each complete sliding window of ``length`` values."""
    window_count = max(0, len(values) - length + 1)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(length):
        hashes += values[offset : offset + window_count]
        hashes *= HASH_BASE
    return hashes


def all_characters() -> str:
    """Return all characters indexed by code point, with surrogates replaced by U+FFFD."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


def members(character_class: str, characters: str) -> np.ndarray:
    """Return a boolean mask of the characters that match a regex character class."""
    mask = np.zeros(len(characters), bool)
    for match in regex.finditer(character_class + "+", characters):
        mask[match.start() : match.end()] = True
    return mask

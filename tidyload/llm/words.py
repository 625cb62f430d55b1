"""Vectorized tokenization of a batch of texts into word hashes and n-gram or skip-gram hashes.

An alphabet is a lookup table that maps each code point to its normalized value within a word, or
to 0 for word separators.
"""

import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

_SINGLE_CHAR_WORD_FLAG = 2**31

# Kana and Chinese characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases only A-Z."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[list(b" \t\n\v\f\r")] = 0
    return table


@cache
def letters_alphabet() -> np.ndarray:
    """Return an alphabet whose words are case-insensitive runs of letters and digits.

    In scripts written without spaces, each character is a separate word.
    """
    characters = map(chr, range(sys.maxunicode + 1))
    table = np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        np.uint32,
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        script = table[start:end]
        script[script > 0] |= _SINGLE_CHAR_WORD_FLAG
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(hash_arrays: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The result depends on their order."""
    combined = np.uint64(seed)
    for hashes in hash_arrays:
        combined = (combined + hashes) * GOLDEN_GAMMA
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


@dataclass(frozen=True)
class Words:
    """The words of a batch as flat arrays. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    text_numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_to_end: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: np.ndarray) -> "Words":
        """Split texts into hashed words.

        ``starts`` and ``ends`` are code point offsets within each text. ``n_to_end`` is the number
        of words remaining in the text, including the current one.
        """
        strings = texts.to_pylist()
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        char_codes = alphabet.take(np.frombuffer(joined, np.uint32))
        is_word_char = char_codes > 0
        can_join = is_word_char & (char_codes < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(can_join[1:] & can_join[:-1])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary)
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary)

        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in strings], np.int64)
        )
        offsets = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(strings)), np.diff(offsets))
        return cls(
            hashes=_hash_words(char_codes[is_word_char], ends - starts),
            offsets=offsets,
            text_numbers=text_indices,
            starts=starts - text_starts[text_indices],
            ends=ends - text_starts[text_indices],
            n_to_end=offsets[1:][text_indices] - np.arange(len(starts)),
        )

    def patterns(self, distances: Iterable[int], seed: int = 0) -> np.ndarray:
        """Hash the words at ``distances`` after each word, padding with 0 past the end of a text."""
        distances, n_words = list(distances), len(self.hashes)
        padded = np.pad(self.hashes, (0, max(distances)))
        return combine(
            (padded[d : d + n_words] * (self.n_to_end > d) for d in distances), seed
        )


def _hash_words(char_codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    packed = np.arange(len(char_codes))
    packed -= np.repeat(offsets[:-1], lengths)
    packed <<= 32
    packed |= char_codes
    return mix64(sum_segments(mix64(packed.view(np.uint64)), offsets))

"""Shingle sets and similarity sketches for near-duplicate detection.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
every shingle to one of t bins, and a bin keeps the minimum value from the first round that fills
it. After t rounds, round t + i assigns all shingles to bin i, so no bin is left empty. Two sets
match in a bin with probability equal to their Jaccard similarity, and the number of matching bins
satisfies Chernoff bounds. Sketching n shingles takes about n + t log t hashes, compared with n * t
for MinHash.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tidyload.llm.batches import map_text_chunks
from tidyload.llm.words import (
    GOLDEN_GAMMA,
    Words,
    combine,
    mix64,
    lengths_to_offsets,
    sum_segments,
    spaced_alphabet,
)

PARITY_WORDS = 16

_HASH_LIST_TYPE = pa.list_(pa.int64())
_SHINGLE_SET_TYPE = pa.struct({"shingles": _HASH_LIST_TYPE, "parity": _HASH_LIST_TYPE})
_SUMMARY_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_high": pa.int64(),
        "set_low": pa.int64(),
        "buckets": _HASH_LIST_TYPE,
    }
)
_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria and locality-sensitive hashing (LSH) parameters."""

    shingle_words: int = 5
    threshold: float = 0.8
    bins_per_band: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.bins_per_band) < 1:
            raise ValueError("shingle_words and bins_per_band must be at least 1")

    @property
    def n_bands(self) -> int:
        """Number of LSH bands that limits the false negative rate at the threshold to ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**self.bins_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding errors cannot affect which pairs match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def build_shingle_set(text: Column | str, config: Similarity) -> Column:
    """Return a struct of a text's distinct ``shingles`` as 64-bit hashes and their ``parity`` bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """
    alphabet = spaced_alphabet()

    def shingle_chunk(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_hashes(
            Words.split(texts, alphabet), config.shingle_words
        )
        shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        return pa.StructArray.from_arrays(
            [shingle_sets, _compute_parity_bitmaps(shingles, offsets)],
            fields=list(_SHINGLE_SET_TYPE),
        )

    return map_text_chunks(text, shingle_chunk, _SHINGLE_SET_TYPE)


def summarize_shingle_set(text: Column | str, config: Similarity) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit hash of the shingle set and one LSH bucket per band."""
    alphabet = spaced_alphabet()

    def summarize_chunk(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_hashes(
            Words.split(texts, alphabet), config.shingle_words
        )
        set_sizes = np.diff(offsets)
        hash_halves = [
            sum_segments(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets((set_sizes > 0) * config.n_bands),
            _compute_lsh_buckets(shingles, set_sizes[set_sizes > 0], config)
            .ravel()
            .view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [set_sizes, *hash_halves, buckets], fields=list(_SUMMARY_TYPE)
        )

    return map_text_chunks(text, summarize_chunk, _SUMMARY_TYPE)


def compute_shingle_hashes(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    is_first_word = np.diff(words.text_numbers, prepend=-1) > 0
    is_shingle_start = (words.n_to_end >= shingle_size) | is_first_word
    shingles = words.patterns(range(shingle_size))[is_shingle_start]
    offsets = lengths_to_offsets(sum_segments(is_shingle_start, words.offsets))
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (shingles != np.roll(shingles, 1)) | is_first_word[
        is_shingle_start
    ]
    return shingles[is_first_occurrence], lengths_to_offsets(
        sum_segments(is_first_occurrence, offsets)
    )


def compute_fast_sketches(
    shingles: np.ndarray, set_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch row of ``n_bins`` values per shingle set.

    ``shingles`` holds the concatenated sets, with lengths ``set_sizes``. Sets must be non-empty.
    """
    sketches = np.full((len(set_sizes), n_bins), _EMPTY_BIN)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    has_empty_bins = np.ones(len(set_sizes), bool)
    completed_rounds = 0
    while len(shingles):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        n_rounds = max(
            1,
            min(
                completed_rounds // 2,
                2**17 // len(shingles),
                2 * n_bins - completed_rounds,
            ),
        )
        rounds = np.arange(
            completed_rounds, completed_rounds + n_rounds, dtype=np.uint64
        )[:, None]
        bins, values = _assign_bins(shingles, rounds, n_bins)
        np.minimum.at(
            sketches.ravel(), (set_indices * n_bins + bins).ravel(), values.ravel()
        )
        completed_rounds += n_rounds
        has_empty_bins[has_empty_bins] = (sketches[has_empty_bins] == _EMPTY_BIN).any(
            axis=1
        )
        active_mask = has_empty_bins[set_indices]
        shingles = shingles[active_mask]
        set_indices = set_indices[active_mask]
    return sketches


def _assign_bins(
    shingles: np.ndarray, rounds: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's bin and value per round. A value's high bits encode its round."""
    hashes = mix64(shingles + (rounds + 1) * GOLDEN_GAMMA)
    random_bins = (hashes & 0xFFFFFF) * n_bins >> 24
    bins = np.where(rounds < n_bins, random_bins, rounds - n_bins)
    round_bits = (2 * n_bins).bit_length()
    return bins.view(np.int64), rounds << (64 - round_bits) | hashes >> round_bits


def _compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bitmap_offsets = np.arange(len(offsets)) * PARITY_WORDS
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
    word_indices = (shingles >> 6).view(np.int64) % PARITY_WORDS
    np.bitwise_xor.at(
        bitmaps,
        bitmap_offsets[:-1].repeat(np.diff(offsets)) + word_indices,
        1 << (shingles & 63),
    )
    return pa.ListArray.from_arrays(bitmap_offsets, bitmaps.view(np.int64))


def _compute_lsh_buckets(
    shingles: np.ndarray, set_sizes: np.ndarray, config: Similarity
) -> np.ndarray:
    n_bands = config.n_bands
    band_size = config.bins_per_band
    sketches = compute_fast_sketches(shingles, set_sizes, n_bands * band_size)
    band_indices = np.arange(n_bands, dtype=np.uint64)
    return combine([band_indices, *np.split(sketches, band_size, axis=1)])

"""Detect license notices anywhere in a text, including reflowed or lightly edited copies.

Texts and templates are converted to three-word shingles, ignoring case and punctuation. Templates
are split into segments and texts into overlapping windows, so any copy of a segment fits entirely
in one window. MinHash LSH retrieves candidate templates for each window, and each candidate is
verified by computing the exact containment of its shingles around the matching windows.

A copy that meets the containment threshold retains most of at least one segment, which gives a
lower bound on the similarity between that segment and its window. Each template is indexed with the
longest bands that keep the false negative probability for such a pair within one in a million.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidyload.llm.batches import map_text_chunks
from tidyload.llm.columns import with_struct_fields
from tidyload.llm.license_texts import get_standard_templates
from tidyload.llm.words import GOLDEN_GAMMA, Words, combine, letters_alphabet, mix64

# The index is shipped to every executor. This limit keeps it under 100 MB.
MAX_TEMPLATE_WORDS = 100_000

_SHINGLE_WORDS = 3
_SHINGLES_PER_SEGMENT = 5
_WINDOW_STEP = 4
_WINDOW_SHINGLES = _SHINGLES_PER_SEGMENT + _WINDOW_STEP - 1
_N_HASHES = 128
_MISS_PROBABILITY = 1e-6

_WINDOWS_PER_BATCH = 1024
_PREFILTER_SLOTS = 2**20

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct({"license": pa.string(), "notices": pa.list_(_NOTICE_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
) -> DataFrame:
    """Add the license ``notices`` found in each ``text`` and the top-scoring notice's ``license``.

    ``templates`` holds (license name, notice text) pairs, each text at least three words long, and
    defaults to ``get_standard_templates()``. Each notice has a ``license``, a ``containment`` (the
    fraction of the template's distinct shingles matched), and ``start`` and exclusive ``end``
    offsets in code points. When notices overlap, the one with the highest score (matched minus
    missing shingles) is kept. Ties are broken by start offset, then by license name.

    Null or empty texts get no notices and a null license. Each row is scanned independently and in
    full. Existing ``license`` and ``notices`` columns are overwritten.
    """
    templates = get_standard_templates() if templates is None else templates
    index = LicenseIndex(templates, min_containment, letters_alphabet())
    return with_struct_fields(docs, map_text_chunks("text", index.scan, _RESULT_TYPE))


def choose_band_length(similarity: float) -> int:
    """Return the most hashes per band that meet ``_MISS_PROBABILITY`` at this Jaccard similarity."""
    for band_length in range(_N_HASHES, 0, -1):
        if (1 - similarity**band_length) ** (
            _N_HASHES // band_length
        ) <= _MISS_PROBABILITY:
            return band_length
    raise ValueError(
        f"{_N_HASHES} hashes cannot find a similarity of {similarity:.2f} reliably"
    )


@dataclass(frozen=True)
class _Template:
    license: str
    n_words: int
    shingles: np.ndarray


@dataclass(frozen=True)
class _Notice:
    license: str
    containment: float
    start: int
    end: int
    strength: int


class LicenseIndex:
    """MinHash LSH index holding license templates and the sorted band keys of their segments."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        alphabet: np.ndarray,
    ) -> None:
        self._alphabet = alphabet
        self._min_containment = min_containment
        words = Words.split(
            pa.array([text for _, text in templates], pa.string()), self._alphabet
        )
        if not templates or np.diff(words.offsets).min() < _SHINGLE_WORDS:
            raise ValueError(
                f"templates are needed, each of {_SHINGLE_WORDS} words or more"
            )
        if len(words.hashes) > MAX_TEMPLATE_WORDS or not 0 < min_containment <= 1:
            raise ValueError(
                f"at most {MAX_TEMPLATE_WORDS} words, and a containment in (0, 1]"
            )

        shingles = words.patterns(range(_SHINGLE_WORDS))
        self._screen = np.zeros(_PREFILTER_SLOTS, bool)
        self._screen[shingles % _PREFILTER_SLOTS] = True
        self._templates = []
        self._band_lengths = set()
        keys = []
        for (name, _), template_shingles in zip(
            templates, np.split(shingles, words.offsets[1:-1])
        ):
            full_shingles = template_shingles[
                : len(template_shingles) - _SHINGLE_WORDS + 1
            ]
            self._templates.append(
                _Template(name, len(template_shingles), np.unique(full_shingles))
            )
            segments, band_length = _pieces(full_shingles, min_containment)
            self._band_lengths.add(band_length)
            keys.append(
                np.unique(
                    _compute_band_keys(
                        _compute_minhash_signatures(segments), band_length
                    )
                )
            )
        template_indices = np.repeat(np.arange(len(keys)), list(map(len, keys)))
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._owners = template_indices[order]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the ``license`` and ``notices`` for each text."""
        words = Words.split(texts, self._alphabet)
        shingles = words.patterns(range(_SHINGLE_WORDS))
        candidates = defaultdict(set)
        for start, template_index in self._collisions(words, shingles):
            candidates[int(words.text_numbers[start]), template_index].add(start)
        notices = [[] for _ in range(len(texts))]
        for (text_index, template_index), starts in candidates.items():
            notices[text_index] += self._verified(
                self._templates[template_index], words, shingles, sorted(starts)
            )
        return pa.array(map(_summarize_notices, notices), _RESULT_TYPE)

    def _collisions(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, template index) candidate pairs that share an LSH band key."""
        window_starts = self._windows(words, shingles)
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            clipped_offsets = np.minimum(
                np.arange(_WINDOW_SHINGLES), words.n_to_end[starts, None] - 1
            )
            signatures = _compute_minhash_signatures(
                shingles[starts[:, None] + clipped_offsets]
            )
            keys = np.hstack(
                [
                    _compute_band_keys(signatures, length)
                    for length in self._band_lengths
                ]
            )
            positions = np.searchsorted(self._keys, keys).ravel()
            keys, starts = keys.ravel(), starts.repeat(keys.shape[1])
            while len(positions):
                hits = (positions < len(self._keys)) & (
                    self._keys.take(positions, mode="clip") == keys
                )
                keys = keys[hits]
                starts = starts[hits]
                positions = positions[hits] + 1
                yield from set(
                    zip(starts.tolist(), self._owners[positions - 1].tolist())
                )

    def _windows(self, words: Words, shingles: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that pass the prefilter.

        Windows without any template shingle cannot collide, so they are safe to skip.
        """
        hit_positions = np.flatnonzero(
            self._screen[(shingles & (_PREFILTER_SLOTS - 1)).view(np.int64)]
        )
        text_starts = words.offsets[words.text_numbers[hit_positions]]
        window_starts = hit_positions - (hit_positions - text_starts) % _WINDOW_STEP
        return np.union1d(
            window_starts, np.maximum(window_starts - _WINDOW_STEP, text_starts)
        )

    def _verified(
        self,
        template: _Template,
        words: Words,
        shingles: np.ndarray,
        window_starts: list[int],
    ) -> Iterator[_Notice]:
        """Yield a notice for each window cluster in a text that meets the containment threshold."""
        text_index = words.text_numbers[window_starts[0]]
        max_span = template.n_words + _WINDOW_SHINGLES
        for cluster in np.split(
            window_starts, np.flatnonzero(np.diff(window_starts) > max_span) + 1
        ):
            context_start = max(
                cluster[0] - template.n_words, words.offsets[text_index]
            )
            context = shingles[
                context_start : min(
                    cluster[-1] + max_span, words.offsets[text_index + 1]
                )
            ]
            match_positions = context_start + np.flatnonzero(
                np.isin(context, template.shingles)
            )
            n_matched = len(np.unique(shingles[match_positions]))
            n_total = len(template.shingles)
            if n_matched / n_total >= self._min_containment:
                yield _Notice(
                    template.license,
                    containment=n_matched / n_total,
                    start=int(words.starts[match_positions[0]]),
                    end=int(words.ends[match_positions[-1] + _SHINGLE_WORDS - 1]),
                    strength=2 * n_matched - n_total,
                )


def _pieces(shingles: np.ndarray, min_containment: float) -> tuple[np.ndarray, int]:
    """Split a template's shingles into segments, one per row, and choose their LSH band length."""
    segment_size = min(_SHINGLES_PER_SEGMENT, len(shingles))
    n_segments = len(shingles) // segment_size
    max_missing = len(shingles) - math.ceil(round(min_containment * len(shingles), 9))
    guaranteed_overlap = max(segment_size - max_missing // n_segments, 0)
    similarity = guaranteed_overlap / (
        _WINDOW_SHINGLES + segment_size - guaranteed_overlap
    )
    return shingles[: n_segments * segment_size].reshape(
        n_segments, segment_size
    ), choose_band_length(similarity)


def _compute_minhash_signatures(shingle_rows: np.ndarray) -> np.ndarray:
    """Return the MinHash signature of each row of shingles."""
    seeds = np.arange(1, _N_HASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(shingle_rows[:, :, None] + seeds).min(axis=1)


def _compute_band_keys(signatures: np.ndarray, band_length: int) -> np.ndarray:
    truncated = signatures[:, : _N_HASHES - _N_HASHES % band_length]
    return combine(np.split(truncated, band_length, axis=1), seed=band_length)


def _summarize_notices(found: list[_Notice]) -> dict:
    selected = []
    covered = bytearray(max((notice.end for notice in found), default=0))
    for notice in sorted(found, key=lambda n: (-n.strength, n.start, n.license)):
        if 1 not in covered[notice.start : notice.end]:
            covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
            selected.append(notice)
    return {
        "license": selected[0].license if selected else None,
        "notices": [
            vars(notice) for notice in sorted(selected, key=lambda notice: notice.start)
        ],
    }

"""Operators that detect and redact personally identifiable information (PII) in a text column."""

import itertools
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tidyload.llm.batches import map_text_chunks
from tidyload.llm.columns import restore_columns, stash_columns, with_struct_fields
from tidyload.llm.pii.detector import Detector, default_detector
from tidyload.llm.pii.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    TextRanges,
    find_strict_spans,
    find_candidate_spans,
)
from tidyload.llm.words import lengths_to_offsets

DEFAULT_THRESHOLD = 0.5

_CHUNK_BYTES = 2**22
_SPANS_PER_BATCH = 2**13

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "is_certain": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    is_certain: bool


def find_personal_data(
    docs: DataFrame,
    detector: Detector | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Detect PII in ``text`` and add the ``spans`` and ``redacted`` columns.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``probability``. Strict pattern matches are flagged ``is_certain`` and always kept. A candidate
    span must reach the probability set for its kind in ``thresholds`` (default 0.5), and is dropped
    if strict matches fully cover it. When candidates overlap, those that overlap no strict match
    take priority, followed by the highest probability. Spans are sorted by start offset, then by
    ``KINDS`` order. Each group of overlapping spans is replaced with a placeholder for the first
    span's kind, e.g. ``[EMAIL]``.

    Null or empty text has no spans and is returned unchanged. Rows are scanned independently and
    without truncation. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    detector = detector or default_detector()
    thresholds = dict.fromkeys(KINDS, DEFAULT_THRESHOLD) | dict(thresholds or {})
    if len(thresholds) > len(KINDS):
        raise ValueError(f"thresholds can be given for {KINDS}")

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return _scan(texts, detector, thresholds)

    stashed_df = stash_columns(docs, text=col("text"))
    scanned_df = with_struct_fields(
        stashed_df, map_text_chunks("text", scan_chunk, _RESULT_TYPE, _CHUNK_BYTES)
    )
    redacted_df = scanned_df.withColumn("redacted", coalesce("redacted", "text"))
    return restore_columns(redacted_df, docs, "spans", "redacted")


def redact_personal_data(
    docs: DataFrame,
    detector: Detector | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Redact ``text`` using ``find_personal_data``, leaving all other columns unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    scanned_df = find_personal_data(packed_df, detector, thresholds)
    redacted_row = col("row").withField("text", col("redacted"))
    return scanned_df.select(redacted_row.alias("row")).select("row.*")


def _scan(
    texts: pa.Array, detector: Detector, thresholds: Mapping[str, float]
) -> pa.Array:
    """Return each text's findings and redacted text, which is null if there are no findings."""
    candidate_texts = {
        i: (texts[i].as_py(), line_ranges)
        for i, line_ranges in _find_candidate_lines(texts).items()
    }
    probable_findings = _find_probable_spans(candidate_texts, detector, thresholds)
    results = [([], None)] * len(texts)
    for text_idx, (text, line_ranges) in candidate_texts.items():
        if findings := _resolve_overlaps(
            find_strict_spans(text, line_ranges), probable_findings[text_idx], len(text)
        ):
            results[text_idx] = (findings, _redact(text, findings))
    return pa.array(results, _RESULT_TYPE)


def _find_candidate_lines(texts: pa.Array) -> dict[int, TextRanges]:
    """Return the (start, end) offsets of lines that match the prefilter, keyed by text index."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    first_line_indices = lines_by_text.offsets.to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_numpy()
    ranges_by_text = defaultdict(list)
    for line_idx, text_idx in zip(
        match_indices.tolist(),
        lines_by_text.value_parent_indices().take(match_indices).to_pylist(),
    ):
        start, end = (
            line_offsets[line_idx : line_idx + 2]
            - line_offsets[first_line_indices[text_idx]]
        ).tolist()
        ranges_by_text[text_idx].append((start, end))
    return ranges_by_text


def _find_probable_spans(
    texts: Mapping[int, tuple[str, TextRanges]],
    detector: Detector,
    thresholds: Mapping[str, float],
) -> defaultdict[int, list[_Finding]]:
    candidates = (
        (text_idx, span)
        for text_idx in texts
        for span in find_candidate_spans(*texts[text_idx])
    )
    findings_by_text = defaultdict(list)
    while batch := list(itertools.islice(candidates, _SPANS_PER_BATCH)):
        probabilities = detector.probabilities(
            [(texts[text_idx][0], span) for text_idx, span in batch]
        )
        for (text_idx, span), probability in zip(batch, probabilities.tolist()):
            if probability >= thresholds[span.kind]:
                findings_by_text[text_idx].append(
                    _Finding(*span, probability, is_certain=False)
                )
    return findings_by_text


def _resolve_overlaps(
    strict_spans: list[Span], probable_findings: list[_Finding], n_chars: int
) -> list[_Finding]:
    uncovered, certain, selected = range(3)
    findings = [_Finding(*span, 1.0, is_certain=True) for span in strict_spans]
    coverage = bytearray(n_chars)
    for finding in findings:
        coverage[finding.start : finding.end] = [certain] * (
            finding.end - finding.start
        )

    def priority_key(finding: _Finding) -> tuple[bool, float]:
        return certain in coverage[finding.start : finding.end], -finding.probability

    for finding in sorted(probable_findings, key=priority_key):
        span_coverage = coverage[finding.start : finding.end]
        if uncovered in span_coverage and selected not in span_coverage:
            coverage[finding.start : finding.end] = [selected] * len(span_coverage)
            findings.append(finding)
    return sorted(
        findings, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact(text: str, findings: list[_Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])

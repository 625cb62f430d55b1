"""Test license detection against brute-force containment scores for all text-template pairs."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows
from tidyload.llm.license_texts import get_standard_templates
from tidyload.llm.licenses import choose_band_length, scan_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_identifies_standard_licenses_at_any_offset(spark):
    cases = [
        (
            f"{generate_text(offset, 0)} {template.upper()} {generate_text(offset % 3, 1)}",
            license_id,
        )
        for license_id, template in get_standard_templates()
        for offset in range(6)
    ]
    licenses_df = scan_licenses(create_documents_df(spark, [text for text, _ in cases]))
    assert_same_rows(licenses_df.select("text", "license"), cases)


def test_banding_finds_all_edited_copies_meeting_containment_threshold(spark):
    rng = random.Random(0)
    templates = [
        (f"T{n}", generate_text(n, f"template {n}"))
        for n in (3, 4, 6, 7, 11, 12, 20, 45, 300)
    ]
    texts = []
    for n in range(900):
        words = rng.choice(templates)[1].split()
        positions = rng.sample(range(len(words)), rng.randint(0, 1 + len(words) // 10))
        words = replace_words(" ".join(words), positions, n).split()
        words.insert(rng.randrange(len(words)), rng.choice(["", "", "inserted"]))
        texts.append(
            f"{generate_text(n % 11, n)} {' '.join(words)} {generate_text(n % 7, -n)}"
        )
    containment_scores = [
        (
            doc_id,
            license_id,
            len(shingles(text) & shingles(template)) / len(shingles(template)),
        )
        for doc_id, text in enumerate(texts)
        for license_id, template in templates
    ]
    expected = [row for row in containment_scores if row[2] >= 0.8]
    assert sum(containment < 1 for _, _, containment in expected) > 100
    licenses_df = scan_licenses(create_documents_df(spark, texts), templates)
    assert_same_rows(
        licenses_df.selectExpr("doc_id", "inline(notices)").drop("start", "end"),
        expected,
    )


def test_reports_notice_spans_in_long_and_edge_case_texts(spark):
    text = f"😀 All rights\nreserved. {EDGE_CASE_TEXTS[-1]} Licensed under CC BY-NC 4.0"
    texts = [*EDGE_CASE_TEXTS, "All rights", "reserved", text, text]
    rows = scan_licenses(
        create_documents_df(spark, texts, [None] * len(texts)).coalesce(1)
    ).collect()
    assert [(row.license, row.notices) for row in rows[:-2]] == [(None, [])] * (
        len(texts) - 2
    )
    assert rows[-1] == rows[-2] and rows[-1].license == "CC-BY-NC-4.0"
    notice_texts = [text[notice.start : notice.end] for notice in rows[-1].notices]
    assert notice_texts == ["All rights\nreserved", "CC BY-NC 4.0"]


def test_rejects_settings_without_recall_guarantee(spark):
    assert [choose_band_length(similarity) for similarity in (1 / 8, 4 / 9)] == [1, 2]
    with pytest.raises(ValueError, match="reliably"):
        scan_licenses(create_documents_df(spark, []), min_containment=0.1)
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_documents_df(spark, []), [("MIT", "MIT License")])


def test_other_columns_pass_through(spark):
    assert_passes_columns_through(
        scan_licenses, create_documents_df(spark, [None]), "license", "notices"
    )

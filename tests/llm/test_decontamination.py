"""Benchmark decontamination tests and a brute-force reference that checks every alignment."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows
from tidyload.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).coalesce(2)


def has_benchmark_overlap(text, item):
    """Return whether the text matches at least 11 aligned words in any 13-word window of the item."""
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for pos, word in enumerate(re.findall(r"[^\W_]+", item.lower())):
        item_positions[word].append(pos)
    for pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset[pos - item_pos].append(item_pos)
    return any(
        end - start < 13
        for matches in matches_by_offset.values()
        for start, end in zip(matches, matches[10:])
    )


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = generate_text(13, "item")
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        f"{generate_text(5, 1)} {replace_words(item, positions, 0)} {generate_text(5, 2)}"
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, texts), create_benchmark_df(spark, [item])
    )
    expected = [
        (n, len(positions) == 2, 11 if len(positions) == 2 else None)
        for n, positions in enumerate(substitutions)
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "matching_words"), expected
    )


def test_short_items_require_full_match_and_matches_do_not_span_documents(spark):
    short_item = generate_text(7, "short")
    tiny_item = generate_text(3, "tiny")
    long_item_words = generate_text(14, "long").split()
    cjk_item = "这是一个用来测试的完全虚构的句子"
    texts = [
        f"😀 {short_item}.",
        replace_words(short_item, [6], 0),
        tiny_item,
        " ".join(long_item_words[:7]),
    ]
    texts += [" ".join(long_item_words[7:]), f"前言{cjk_item}"]
    benchmark_df = create_benchmark_df(
        spark, [short_item, tiny_item, " ".join(long_item_words), cjk_item]
    )
    docs = create_documents_df(spark, texts, [None, None, 1, 1, 2, 3]).coalesce(1)
    flagged_df = flag_contaminated(docs, benchmark_df)
    assert_same_rows(
        flagged_df.filter("contaminated").select("doc_id", "leak_start", "leak_end"),
        [(None, 2, 2 + len(short_item)), (3, 2, 2 + len(cjk_item))],
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS[:8])
    assert_same_rows(
        drop_contaminated(docs, create_benchmark_df(spark, [])),
        map(tuple, docs.collect()),
    )


def test_other_columns_pass_through(spark):
    benchmark_df = create_benchmark_df(spark, [generate_text(20, 0)])
    docs = create_documents_df(spark, [generate_text(20, 0), "clean"])
    output_columns = (
        "contaminated",
        "leaked_item",
        "matching_words",
        "leak_start",
        "leak_end",
    )
    assert_passes_columns_through(
        lambda df: flag_contaminated(df, benchmark_df), docs, *output_columns
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="can miss 2"):
        OverlapRule(masks=("111111",))

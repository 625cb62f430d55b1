"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
    generate_text,
    replace_words,
    split_into_words,
)
from tests.support import assert_same_rows
from tidyload.llm import linking
from tidyload.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tidyload.llm.sketches import Similarity, compute_fast_sketches


def brute_force_groups(ids, texts, shingle_words, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_into_words(text)]
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    groups = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        if intersection_size and 100 * intersection_size >= threshold_percent * (
            len(a) + len(b) - intersection_size
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    rows = []
    for doc_id, shingles, doc_group in zip(ids, shingle_sets, groups):
        member_ids = [
            other_id
            for other_id, group in zip(ids, groups)
            if group == doc_group and other_id is not None
        ]
        min_id = min(member_ids, default=None)
        rows.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return rows


def generate_overlapping_texts():
    """Generate texts with several overlap patterns.

    Includes a chain of successive edits, variants near the similarity threshold, two large groups
    connected by one bridge document, and texts that share a passage.
    """
    rng = random.Random(0)
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, n: replace_words(text, [4 * n], n),
        initial=generate_text(100, "chain"),
    )
    base_text = generate_text(120, "cloud")
    variants = [
        replace_words(base_text, rng.sample(range(120), 2 + n % 2), n)
        for n in range(150)
    ]
    original = generate_text(200, "groups")
    edited = replace_words(generate_text(200, "groups"), range(0, 40, 5), "far")
    group_texts = [
        f"{text} {generate_text(1, n)}"
        for text in (original, edited)
        for n in range(40)
    ]
    bridge_text = " ".join(edited.split()[:18] + original.split()[18:])
    shared_passage_texts = [
        f"{generate_text(60, 'passage')} {generate_text(2 + n % 12, n)}"
        for n in range(60)
    ]
    return [*edit_chain, *variants, *group_texts, bridge_text, *shared_passage_texts]


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, length, percent):
    texts = [*generate_overlapping_texts(), *EDGE_CASE_TEXTS]
    ids = random.Random(1).sample(range(-50, 1000), len(texts))
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts, ids), Similarity(length, percent / 100)
    )
    assert_same_rows(groups_df, brute_force_groups(ids, texts, length, percent))


def test_comparisons_are_bounded_for_large_groups_and_partial_overlaps(
    spark, monkeypatch
):
    near_duplicates = [
        replace_words(generate_text(200, "original"), [n % 200], n) for n in range(600)
    ]
    overlapping_texts = [
        f"{generate_text(80, 'passage')} {generate_text(20, n)}" for n in range(600)
    ]
    for n in range(600):
        positions = random.Random(n).sample(range(2, 198, 3), 4)
        overlapping_texts.append(
            replace_words(generate_text(200, "form"), positions, f"entry {n}")
        )
    expected = brute_force_groups(range(600), overlapping_texts[600:], 3, 85)
    original_verify = linking._verified
    pair_counts = []

    def count_and_verify(pairs, sets, similarity):
        pair_counts.append(pairs.count())
        return original_verify(pairs, sets, similarity)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    groups_df = group_near_duplicates(
        create_documents_df(spark, near_duplicates + overlapping_texts),
        Similarity(3, 0.85),
    )
    assert groups_df.filter("kept").count() == 1 + 600 + sum(
        is_kept for *_, is_kept in expected
    )
    assert sum(pair_counts) < 10 * (len(near_duplicates) + len(overlapping_texts))


def test_keeps_one_row_per_group_and_all_null_or_empty_texts(spark):
    text = generate_text(100, "kept")
    texts = [
        text,
        text,
        replace_words(text, [50], 0),
        generate_text(100, "other"),
        None,
        "",
        "",
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts, [3, 3, 4, 4, 5, 6, 7])
    )
    expected = [(3, text), (4, texts[3]), (5, None), (6, ""), (7, "")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_other_columns_pass_through(spark):
    assert_passes_columns_through(
        drop_near_duplicates, create_documents_df(spark, ["a b", "A B", None])
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    n_pairs, n_bins = 200, 180
    unions = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, size), dtype=np.uint64
    )
    sizes = np.full(n_pairs, size * 2 // 3)
    left_sketches = compute_fast_sketches(unions[:, : sizes[0]].ravel(), sizes, n_bins)
    right_sketches = compute_fast_sketches(
        unions[:, -sizes[0] :].ravel(), sizes, n_bins
    )
    union_sketches = compute_fast_sketches(
        unions.ravel(), np.full(n_pairs, size), n_bins
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert (
        left_sketches.max() < 2**64 - 1
        and (np.minimum(left_sketches, right_sketches) == union_sketches).all()
    )
    assert abs(estimates.mean() - 1 / 3) < 0.01
    assert estimates.std() < 1.15 * np.sqrt(1 / 3 * 2 / 3 / n_bins)

"""Test source mixing against independently computed targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, get_physical_plan
from tidyload.llm.mixing import (
    assign_round_robin_weights,
    mix_manifest,
    mix_sources,
    explode_copies,
)
from tidyload.llm.queries import build_training_mix


def compute_capped_targets(sizes, weights, total, max_epochs):
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining = total - sum(capped_targets.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


def create_weights_df(spark, source_weights):
    return spark.createDataFrame(source_weights, "source string, weight double")


def test_sampled_size_is_within_half_a_document_of_capped_target(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[:8], *["w " * rng.randrange(60) for _ in range(6000)]]
    source_names = ["B", "a", "é", "\uffff", "😀", None]
    sources = ["empty"] * 3 + rng.choices(
        source_names, [1, 40, 9, 12, 3, 6], k=len(texts) - 3
    )
    rows = build_training_mix(
        create_documents_df(spark, texts, sources=sources)
    ).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(split_into_words(row.text)) and 0 <= row.copies <= 2
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    weights = dict(zip(["B", "a", "empty", *source_names[2:]], [3, 1, 2, 3, 1, 2, 3]))
    targets = compute_capped_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    assert len(rows) == len(texts)
    assert all(row.source_size == source_sizes[row.source] for row in rows)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_handles_edge_case_weights_sizes_and_ids(spark):
    sources = ["twice", "twice", "twice", "unlisted", "negative", "twice"]
    docs = create_documents_df(
        spark, ["ab", "ab", EDGE_CASE_TEXTS[-1], "d", "e", None], [None] * 6, sources
    )
    weights_df = create_weights_df(
        spark, [("twice", 1.0), ("twice", 1.0), ("negative", -1.0), ("no", None)]
    )
    mixed_df = mix_sources(
        docs, weights_df, volume=9, max_epochs=3, size=col("n_chars")
    )
    expected = [(2, 3), (2, 3), (len(EDGE_CASE_TEXTS[-1]), 3), (1, 0), (1, 0), (0, 0)]
    assert_same_rows(mixed_df.select("size", "copies"), expected)
    assert_same_rows(explode_copies(mixed_df).select("epoch"), [(1,), (2,), (3,)] * 3)


def test_manifest_matches_mix_without_rescanning_text(spark):
    texts = [*EDGE_CASE_TEXTS[:8], *["w " * (n % 9) for n in range(92)]]
    docs = create_documents_df(spark, texts, [None, *range(49)] * 2, ["a", None, "b"])
    manifest_df = build_training_mix(
        with_conflicting_columns(docs, "size", "copies"), mix_manifest
    )
    assert_same_rows(
        manifest_df, build_training_mix(docs).select(manifest_df.columns).collect()
    )
    assert "text" not in get_physical_plan(manifest_df)
    assert not build_training_mix(docs.limit(0), mix_manifest).collect()


def test_plan_has_no_sort_python_udf_or_hash_partitioning(spark):
    plan = get_physical_plan(
        build_training_mix(create_documents_df(spark, ["a b", "c"]))
    )
    assert not [node for node in ("Sort", "Python", "hashpartitioning") if node in plan]


def test_other_columns_pass_through(spark):
    assert_passes_columns_through(
        lambda df: mix_sources(df, assign_round_robin_weights(df, [1])),
        create_documents_df(spark, ["a b", None]),
        *("size", "source_size", "target", "copies"),
    )

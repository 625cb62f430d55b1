"""Test quality metrics against a plain Python reference, and verify rule evaluation order."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error, size, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
    generate_text,
    split_into_words,
)
from tests.support import assert_same_rows, get_physical_plan
from tidyload.llm import quality

METRICS = [
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]


def brute_force_metrics(text):
    words = split_into_words(text)
    lines = [line for line in text.split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "#<", "😀\t", "\r"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    quality_df = quality.judge_quality(
        create_documents_df(spark, texts), report=METRICS
    )
    assert_same_rows(
        quality_df.select("doc_id", *[metric.__name__ for metric in METRICS]),
        [
            (doc_id, *brute_force_metrics(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "Python" not in get_physical_plan(
        quality_df
    ) and "Exchange" not in get_physical_plan(quality_df)


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    text = generate_text(60, "clean")
    cases = [
        (text, None),
        (EDGE_CASE_TEXTS[-1], None),
        (None, "too_short"),
        (f"{text} {text}", "repetitive"),
        (text.replace(" ", "", 50), "odd_word_length"),
        (text.replace(" ", " | "), "many_symbols"),
        ("\n".join([text, *["Menu", "Next"] * 3]), "repeated_lines"),
        (text.upper(), "mostly_capitals"),
        (" ".join(map(str, range(100, 160))), "few_letters"),
    ]
    docs = create_documents_df(spark, [text for text, _ in cases], [None] * len(cases))
    default_order_df = quality.judge_quality(docs, sample_rows=0)
    assert_same_rows(default_order_df.select("text", "rejected_by"), cases)
    assert_same_rows(
        quality.drop_low_quality(docs).select("text"), [(text,), (EDGE_CASE_TEXTS[-1],)]
    )


def test_rules_short_circuit_after_first_rejection(spark):
    def raise_on_short_text(text, words):
        return when(size(words) < 10, raise_error(lit("evaluated"))).otherwise(0)

    rules = [
        quality.TOO_SHORT,
        quality.Rule("late", raise_on_short_text, lambda n, _: n > 0),
    ]
    quality_df = quality.judge_quality(
        create_documents_df(spark, ["a", generate_text(20, 0)]), rules, sample_rows=0
    )
    assert_same_rows(quality_df.select("kept"), [(False,), (True,)])


def test_cheaper_rule_runs_first_when_rejections_are_identical(spark):
    too_long_rule = quality.Rule(
        "too_long", quality.n_words, lambda count, _: count > 1000
    )
    docs = create_documents_df(spark, ["again " * 5000] * 40)
    quality_df = quality.judge_quality(docs, [quality.REPETITIVE, too_long_rule])
    assert {row.rejected_by for row in quality_df.collect()} == {"too_long"}


def test_rule_ordering_counts_only_incremental_rejections():
    failure_counts = {frozenset("ab"): 50, frozenset("c"): 10, frozenset(): 900}
    costs = {"a": 1, "b": 2, "c": 5, "d": 1.5}
    assert quality.order_rules_by_efficiency(costs, failure_counts) == [
        "a",
        "c",
        "d",
        "b",
    ]


def test_other_columns_pass_through(spark):
    docs = create_documents_df(spark, [generate_text(20, 0), None])
    assert_passes_columns_through(quality.judge_quality, docs, "rejected_by", "kept")
    assert_passes_columns_through(quality.drop_low_quality, docs)

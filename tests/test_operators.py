"""Test distributed operators against brute force on synthetic data with hot keys and nulls."""

import itertools
import random
import statistics
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count_if, when

from tests.support import assert_same_rows, get_physical_plan
from tidyload.operators import bloom, lookup, ordering, timelines
from tidyload.operators.clipping import ClipRule, sigma_clip
from tidyload.operators.components import connected_components
from tidyload.operators.covering import drop_covered_rows
from tidyload.operators.one_edit import find_one_edit_links
from tidyload.scratch import new_scratch_path


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("table_keys", [[1], [1, None]])
def test_lookup_join_is_null_safe_for_numeric_keys(spark, table_keys):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key long")
    lookup_df = spark.createDataFrame([(key,) for key in table_keys], "key long")
    assert_same_rows(
        lookup.lookup_join(df, lookup_df, ["key"], "inner"), list(zip(table_keys))
    )


def test_lookup_rejects_joins_incompatible_with_salting(spark):
    table = lookup.Lookup(spark.range(3), ["id"])
    with pytest.raises(ValueError, match="'full'"):
        table.join(spark.range(3), "full")
    with pytest.raises(TypeError, match="same types"):
        table.join(spark.range(3).select(col("id").cast("int")))


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(99).withColumn("key", col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["key"], ["id"], n=2, rank="rank")
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "Partial" in get_physical_plan(top_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 5000), 900)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *[(nodes[300], leaf) for leaf in nodes[301:600]],
        *[tuple(rng.sample(nodes[600:], 2)) for _ in range(200)],
    ]
    df = spark.createDataFrame(
        [*edges, *edges[:9], (9999, 9999)], "node long, peer long"
    )
    assert_same_rows(connected_components(df), brute_force_components(edges).items())


def test_connected_components_keeps_only_last_iteration_in_scratch(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    tables_before = set(scratch_dir.iterdir())
    chain = spark.range(20).select(
        col("id").alias("node"), (col("id") + 1).alias("peer")
    )
    assert_same_rows(connected_components(chain), [(node, 0) for node in range(21)])
    assert len(set(scratch_dir.iterdir()) - tables_before) == 1


def test_one_edit_links_are_valid_and_match_all_pairs_components(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(250)}
    for length in (15, 16, 17, 400):
        base = "".join(rng.choices("xyz", k=length))
        for pos in {0, 3, 4, length // 2, length - 1, length}:
            texts |= {
                base,
                base[:pos] + "!" + base[pos:],
                base[:pos] + "??" + base[pos + 1 :],
            }
            texts |= {base[:pos] + base[pos + 1 :], base[:pos] + "#" + base[pos + 1 :]}
    texts = sorted(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    edges = find_one_edit_links(df, "n", "text").collect()
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = [(a, b) for a, b in pairs if is_one_edit_apart(texts[a], texts[b])]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert brute_force_components(edges) == brute_force_components(expected)


@pytest.mark.parametrize("values_per_row", [1000, 5])
def test_sigma_clip_result_is_independent_of_values_per_row(spark, values_per_row):
    groups = {
        "cascade": [5.0] * 40 + [5.5, 60.0, 900.0, 9000.0, 9000.0],
        "both ends": [100.0] * 60 + [1.0, 199.0],
        "spread": [float(n) for n in range(30)],
        None: [7.0],
    }
    expected = []
    for key, values in groups.items():
        inliers = values
        for n_passes in itertools.count():
            mean, threshold = (
                statistics.mean(inliers),
                3 * statistics.pstdev(inliers) + 0.005,
            )
            previous, inliers = inliers, [
                x for x in inliers if abs(x - mean) <= threshold
            ]
            if inliers == previous:
                break
        summary = (
            len(inliers),
            min(inliers),
            max(inliers),
            statistics.mean(inliers),
            n_passes,
        )
        expected.append((key, len(values), *summary))
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, price double")
    ranges = sigma_clip(df, "key", "price", ClipRule(3, 0.005), values_per_row)
    assert_same_rows(ranges, expected)


def test_drops_covered_rows_for_all_null_patterns(spark):
    rng = random.Random(0)
    rows = {(rng.choice("kkl"), *rng.choices([None, 0, 1, 2], k=4)) for _ in range(120)}
    rows.add(("alone", None, None, None, None))

    def covers(other, row):
        return other != row and all(
            value in (None, other_value) for value, other_value in zip(row, other)
        )

    df = spark.createDataFrame(
        sorted(rows, key=str), "key string, a int, b int, c int, d int"
    )
    expected = [row for row in rows if not any(covers(other, row) for other in rows)]
    assert_same_rows(drop_covered_rows(df, ["key"]), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000).withColumn("note", when(col("id") % 2 == 0, "even"))
    bloom_df = bloom.build_bloom_filter(
        df.filter("id < 20000"), df.columns, expected_rows=20_000
    )
    probed_df = bloom.probe_bloom_filter(df, df.columns, bloom_df, "maybe")
    hits = dict(probed_df.groupBy(col("id") < 20_000).agg(count_if("maybe")).collect())
    assert hits[True] == 20_000 and hits[False] < 100
    assert bloom_df.count() <= 20_000 / 16


def test_session_ends_only_when_gap_exceeds_timeout(spark):
    timeout = timedelta(minutes=30)
    noon = datetime(2024, 3, 10, 12)
    times = [noon, noon, noon + timeout, noon + 2 * timeout + timedelta(microseconds=1)]
    df = spark.createDataFrame(
        [("a", time) for time in times], "key string, at timestamp_ntz"
    )
    spans = timelines.aggregate_activity_spans(df, "key", "at", timeout)
    sessions = timelines.merge_spans(spans, "key", timeout)
    assert_same_rows(sessions, [("a", noon, times[2], 3), ("a", times[3], times[3], 1)])

"""Check estimates and sampling against exact results, within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows
from tidyload.estimates import queries, sketches
from tidyload.operators.cleaner import repair_and_require_keys
from tidyload.plans.feeds import (
    AMOUNTS,
    SALES_SPEC,
    clean_export,
    daily_feed,
    raw_export,
)
from tidyload.quality.queries import review_sample
from tidyload.quality.sampling import stratified_sample


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    data_dirs = {
        "generated": str(data_root / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return clean_export(spark, data_dir).collect()


def test_row_counts(spark, data_dir, sales):
    raw_df = raw_export(spark, data_dir)
    [audit] = queries.approx_row_count_audit(spark, data_dir).collect()
    n_keyed = repair_and_require_keys(raw_df, SALES_SPEC).count()
    assert (audit.raw_rows, audit.keyless_rows) == (
        raw_df.count(),
        raw_df.count() - n_keyed,
    )
    assert abs(audit.est_clean_rows - len(sales)) <= max(2, 0.02 * len(sales))
    assert audit.est_clean_rows <= n_keyed
    assert audit.est_removed_rows == audit.raw_rows - audit.est_clean_rows


def test_distinct_products(spark, data_dir, sales):
    products = defaultdict(set)
    for sale in sales:
        if sale.date:
            week_start = sale.date - timedelta(sale.date.weekday())
            products["week", sale.store_id, week_start].add(sale.product_id)
            products["store", sale.store_id, None].add(sale.product_id)
            products["total", None, None].add(sale.product_id)
    estimates = queries.approx_distinct_products(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(products))
    for row in estimates:
        exact = len(products[row[:3]])
        assert abs(row.est_products - exact) <= max(3, 0.05 * exact)


def test_amount_quantiles(spark, data_dir, sales):
    groups = defaultdict(list)
    for sale in sales:
        for name in AMOUNTS:
            if sale[name] is not None:
                groups[sale.product_category, name].append(sale[name])
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for row in estimates:
        values = sorted(groups[row[:2]])
        assert row.n_values == len(values) and row.p01 <= row.p50 <= row.p99
        tolerance = 1 + len(values) / 1000
        for quantile, value in zip((0.01, 0.5, 0.99), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_frequent_values(raw_df, estimates):
    rows = raw_df.collect()
    for name in raw_df.columns:
        counts = Counter(row[name] for row in rows if row[name] is not None)
        top_k = sorted(row[1:] for row in estimates if row.column_name == name)
        assert [rank for rank, _, _ in top_k] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert [n for _, _, n in top_k] == sorted(
            (n for _, _, n in top_k), reverse=True
        )
        exact_counts = [counts.pop(value) for _, value, _ in top_k]
        assert all(
            abs(n - exact) <= len(rows) / 1000
            for (_, _, n), exact in zip(top_k, exact_counts)
        )
        assert not counts or max(counts.values()) <= min(exact_counts) + len(rows) / 500


def test_frequent_values(spark, data_dir):
    estimates = queries.approx_frequent_values(spark, data_dir).collect()
    assert_frequent_values(raw_export(spark, data_dir), estimates)


def test_frequent_values_with_few_or_no_heavy_hitters(spark):
    id_string = col("id").cast("string")
    raw_df = spark.range(40_000).select(
        id_string.alias("unique"),
        when(col("id") > 30_000, "stuck").otherwise(id_string).alias("late_hot"),
        lit(None).cast("string").alias("empty"),
    )
    assert_frequent_values(raw_df, sketches.estimate_frequent_values(raw_df).collect())


def test_already_loaded_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, sales
):
    arrivals = repair_and_require_keys(
        daily_feed(spark, data_dir), SALES_SPEC, keep=["arrival_id"]
    ).collect()
    results = queries.already_loaded_screen(spark, data_dir).collect()
    assert sorted(row.arrival_id for row in results) == sorted(
        row.arrival_id for row in arrivals
    )
    maybe_loaded, loaded = dict(results), set(sales)
    positives = {row[1:] for row in arrivals if maybe_loaded[row.arrival_id]}
    negatives = {row[1:] for row in arrivals if maybe_loaded[row.arrival_id] is False}
    assert None not in maybe_loaded.values() and not negatives & (loaded | positives)
    assert len(positives - loaded) <= 0.02 * len(negatives) + 5


def test_review_sample_is_stratified_by_store(spark, data_dir):
    strata = defaultdict(list)
    for row in sorted(daily_feed(spark, data_dir).drop("arrived_at").collect()):
        strata[(row.store_id or "").strip(" ") or None].append(tuple(row))
    sample = sorted(
        review_sample(spark, data_dir).collect(), key=lambda row: row.arrival_id
    )
    positions = []
    for stratum, rows in strata.items():
        sampled_rows = [row for row in sample if row.stratum == stratum]
        assert [row.draw_no for row in sampled_rows] == list(
            range(1, min(20, len(rows)) + 1)
        )
        assert {row.stratum_rows for row in sampled_rows} == {len(rows)}
        positions += [(rows.index(row[3:]) + 0.5) / len(rows) for row in sampled_rows]
    assert len(positions) == len(sample)
    assert abs(sum(positions) - len(sample) / 2) <= 1.5 * math.sqrt(len(sample))


def test_sample_depends_on_seed_not_row_order(spark):
    def take_sample(df, seed):
        return stratified_sample(df, col("id") % 2, "id", size=5, seed=seed)

    baseline = take_sample(spark.range(500), seed=1).collect()
    assert_same_rows(
        take_sample(spark.range(499, -1, -1, numPartitions=3), seed=1), baseline
    )
    assert set(take_sample(spark.range(500), seed=2).collect()) != set(baseline)

"""Tests for the ML jobs: holdout accuracy, label leakage, and valid output for edge cases."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, when

from tests.support import assert_same_rows
from tidyload.matching import resends
from tidyload.matching.queries import link_damaged_duplicates
from tidyload.models import anomalies, queries, volume, wrong_amounts
from tidyload.models.category import CategoryModel
from tidyload.models.cost import CostModel
from tidyload.operators.cleaner import clean, repair
from tidyload.plans.feeds import SALES_SPEC, SALES_SCHEMA, clean_export, daily_feed
from tidyload.scratch import new_scratch_path
from tidyload.sources.parquet import read_table

START = queries.FORECAST_START


@pytest.fixture(scope="module")
def generated_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


def load_repaired_arrivals(spark, data_dir):
    return repair(daily_feed(spark, data_dir), SALES_SPEC, keep=["arrival_id"])


def generate_ground_truth_sales(rng, n):
    """Generate clean synthetic sales, skewed toward a few stores and products."""
    products = [
        (f"{rng.randrange(10**7, 10**8)}", rng.choice(["Toys", "Tea"]), 10.0 + i)
        for i in range(60)
    ]
    sales = []
    for _ in range(n):
        [store] = rng.choices(range(30), weights=[1 / (1 + rank) for rank in range(30)])
        [(product, category, mrp)] = rng.choices(
            products, [1 / (1 + rank) for rank in range(60)]
        )
        discount = round(mrp * rng.choice([0, 0.05, 0.1]), 2)
        amounts = (mrp, round(mrp * 0.6, 2), discount, round(mrp - discount, 2))
        day = START - timedelta(rng.randrange(1, 90))
        sales.append(
            (f"ST{store:04}", f"Town {store % 7}", category, product, *amounts, day)
        )
    return sales


def replace_fields(sale, **overrides):
    return tuple(
        overrides.get(name, value) for name, value in zip(SALES_SPEC.names, sale)
    )


def test_category_model_beats_majority_class_baseline(spark, generated_dir):
    counts = Counter(
        sale.product_category for sale in clean_export(spark, generated_dir).collect()
    )
    predictions = queries.predict_category(spark, generated_dir)
    rows = predictions.dropna(subset="product_category").collect()
    accuracy = statistics.mean(
        row.product_category == row.predicted_category for row in rows
    )
    baseline = statistics.mean(
        row.product_category == counts.most_common(1)[0][0] for row in rows
    )
    assert accuracy > max(0.9, baseline + 0.2)


def test_cost_model_beats_global_ratio_baseline(spark, generated_dir):
    priced_df = clean_export(spark, generated_dir).filter("mrp > 0 AND cp > 0")
    baseline = col("mrp") * priced_df.selectExpr("median(cp / mrp)").first()[0]
    eval_df = queries.estimate_missing_cost(spark, generated_dir).filter("cp > 0")
    eval_df = eval_df.join(
        load_repaired_arrivals(spark, generated_dir).drop("cp"), "arrival_id"
    )
    errors = [
        median(F.abs(cost / col("cp") - 1)) for cost in (col("predicted_cp"), baseline)
    ]
    model_error, baseline_error = eval_df.select(*errors).first()
    assert model_error <= baseline_error / 2


def test_predictions_cover_edge_cases_without_label_leakage(spark, odd_dir):
    sales = clean_export(spark, odd_dir)
    arrivals = load_repaired_arrivals(spark, odd_dir)
    category_model = CategoryModel(sales)
    predicted = (
        category_model.predict(arrivals, "arrival_id")
        .drop("product_category")
        .collect()
    )
    assert len(predicted) == arrivals.count()
    known_categories = {sale.product_category for sale in sales.collect()} - {None}
    assert {row.predicted_category for row in predicted} <= known_categories
    masked_df = category_model.predict(
        arrivals.withColumn("product_category", lit("?")), "arrival_id"
    )
    assert_same_rows(masked_df.drop("product_category"), predicted)

    cost_model = CostModel(sales)
    predicted = cost_model.predict(arrivals, "arrival_id").drop("cp").collect()
    assert len(predicted) == arrivals.filter("mrp > 0").count()
    assert all(0 <= row.predicted_cp < math.inf for row in predicted)
    masked_df = cost_model.predict(arrivals.withColumn("cp", lit(1.0)), "arrival_id")
    assert_same_rows(masked_df.drop("cp"), predicted)


def test_untrained_models_predict_null_for_every_row(spark, odd_dir, empty_dir):
    arrivals = load_repaired_arrivals(spark, odd_dir).filter("mrp > 0")
    for model_cls in (CategoryModel, CostModel):
        rows = (
            model_cls(clean_export(spark, empty_dir))
            .predict(arrivals, "arrival_id")
            .collect()
        )
        assert [row[2] for row in rows] == [None] * arrivals.count()
    assert queries.predict_category(spark, empty_dir).isEmpty()
    assert queries.estimate_missing_cost(spark, empty_dir).isEmpty()


def test_cost_baseline_ignores_refunds_and_imputed_list_prices(spark):
    [sale] = generate_ground_truth_sales(random.Random(0), 1)
    prices = [(10.0, 4.0), (10.0, 6.0), *[(-10.0, -9.0), (None, 9.0)] * 5]
    sales = spark.createDataFrame(
        [replace_fields(sale, mrp=m, cp=c) for m, c in prices], SALES_SCHEMA
    )
    arrivals = sales.limit(1).withColumns(
        {"mrp": lit(20.0), "cp": lit(10.0), "id": lit(1)}
    )
    model = CostModel(sales)
    errors = model.evaluate(model.predict(arrivals, "id"), arrivals)
    assert errors["baseline"] == pytest.approx(0)


@pytest.mark.parametrize("cost", [0.0, None])
def test_cost_model_predicts_zero_without_valid_training_costs(spark, cost):
    rows = [
        replace_fields(sale, cp=cost)
        for sale in generate_ground_truth_sales(random.Random(0), 8)
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert {
        row.predicted_cp for row in CostModel(sales).predict(sales, "date").collect()
    } == {0.0}


def test_volume_forecast_beats_four_week_mean(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    is_recent = col("date").between(START - timedelta(28), START - timedelta(1))
    recent_sales = clean_export(spark, data_dir).filter(is_recent)
    totals = Counter(dict(recent_sales.groupBy("store_id").count().collect()))
    rows = queries.forecast_feed_volume(spark, data_dir).collect()
    model_error = sum((row.expected_rows - row.actual_rows) ** 2 for row in rows)
    baseline_error = sum(
        (totals[row.store_id] / 28 - row.actual_rows) ** 2 for row in rows
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_captures_weekly_seasonality_and_store_openings_and_closures(spark):
    ages = {
        "steady": range(1, 71),
        "new": range(1, 29),
        "closed": range(29, 71),
        "ancient": [9000],
    }
    ages["future"] = [0, -3]
    days = [
        (store, START - timedelta(age))
        for store, sale_ages in ages.items()
        for age in sale_ages
    ]
    rows = [
        (store, day)
        for store, day in days
        for _ in range(6 if day.weekday() == 5 else 2)
    ]
    model = volume.VolumeModel(
        spark.createDataFrame(rows, "store_id string, date date"), START
    )
    week = [START + timedelta(offset) for offset in range(7)]
    assert_same_rows(
        model.forecast(7).drop("baseline_rows"),
        [
            (s, day, 6.0 if day.weekday() == 5 else 2.0)
            for s in ("steady", "new")
            for day in week
        ]
        + [(store, day, 0.0) for store in ("closed", "ancient") for day in week],
    )


def run_forecast(spark, counts):
    """Return each store's first-day forecast, given (store, age in days, row count) tuples."""
    rows = [
        (store, START - timedelta(age))
        for store, age, n_rows in counts
        for _ in range(n_rows)
    ]
    model = volume.VolumeModel(
        spark.createDataFrame(rows, "store_id string, date date"), START
    )
    return {row.store_id: row.expected_rows for row in model.forecast(1).collect()}


def test_forecast_from_stale_export_is_robust_to_outlier_dates(spark):
    history = [(store, age, 20) for store in "ab" for age in range(92, 366)]
    outliers = [("a", (START - date(1970, 1, 1)).days - n, 3) for n in range(7)]
    assert run_forecast(spark, history + outliers) == pytest.approx(
        {"a": 20, "b": 20}, rel=1e-3
    )


def test_forecast_uses_full_sales_history(spark):
    recent = [(store, age, 4) for store in "ab" for age in range(1, 92)]
    older = [
        (store, age, n) for store, n in [("a", 20), ("b", 4)] for age in range(92, 366)
    ]
    forecast = run_forecast(spark, recent + older)
    assert forecast["a"] > forecast["b"] and 8 < sum(forecast.values()) < 16


def test_forecast_returns_fourteen_valid_days_per_known_store(spark, awkward_dir):
    sales = clean_export(spark, awkward_dir).filter(col("date") < START).collect()
    feed = clean(daily_feed(spark, awkward_dir), SALES_SPEC).collect()
    actual_counts = Counter((sale.store_id, sale.date) for sale in feed)
    keys = {
        (sale.store_id, START + timedelta(offset))
        for sale in sales
        for offset in range(14)
    }
    forecast = queries.forecast_feed_volume(spark, awkward_dir)
    assert_same_rows(
        forecast.drop("expected_rows"), [(*key, actual_counts[key]) for key in keys]
    )
    assert all(0 <= row.expected_rows < math.inf for row in forecast.collect())


def test_wrong_amount_scores_meet_auc_threshold(spark, generated_dir):
    scored_df = queries.score_wrong_amounts(spark, generated_dir)
    negatives, positives = [
        [row.score for row in scored_df.collect() if row.is_wrong == n] for n in (0, 1)
    ]
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert auc >= 0.9
    assert wrong_amounts.area_under_roc(scored_df, "is_wrong") == pytest.approx(auc)


def test_flipping_label_changes_only_other_rows_scores(spark, generated_dir):
    labeled_df = read_table(spark, generated_dir, "reviewed_transactions")
    flipped_id = labeled_df.filter("is_wrong = 1").agg(F.min("review_id")).first()[0]
    flipped_label = when(col("review_id") == flipped_id, 0).otherwise(col("is_wrong"))
    before, after = [
        dict(
            wrong_amounts.score_rows(df, "review_id", "is_wrong")
            .drop("is_wrong")
            .collect()
        )
        for df in (labeled_df, labeled_df.withColumn("is_wrong", flipped_label))
    ]
    assert before[flipped_id] == after[flipped_id] and before != after


def test_scores_every_reviewed_row(spark, awkward_dir):
    labeled_df = read_table(spark, awkward_dir, "reviewed_transactions")
    scored_df = queries.score_wrong_amounts(spark, awkward_dir)
    assert_same_rows(
        scored_df.drop("score"), labeled_df.select("review_id", "is_wrong").collect()
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    sales = sorted(set(generate_ground_truth_sales(random.Random(0), 4000)))
    [(most_common_key, _)] = Counter((sale[0], sale[3]) for sale in sales).most_common(
        1
    )
    base_sale = next(sale for sale in sales if (sale[0], sale[3]) == most_common_key)
    injected = {
        replace_fields(base_sale, store_location="Nowhere"): "location_for_store",
        replace_fields(base_sale, product_category="Hats"): "category_for_product",
        replace_fields(base_sale, cp=base_sale[5] * 100): "cost_ratio_for_product",
        replace_fields(base_sale, sp=base_sale[7] + 1): "amount_balance",
        replace_fields(base_sale, product_id="12"): "product_id_length",
        replace_fields(base_sale, date=date(1970, 1, 1)): "date",
    }
    df = spark.createDataFrame([*sales, *injected], SALES_SCHEMA)
    ranked_df = anomalies.rank_sales(anomalies.score_sales(df))
    top_rows = ranked_df.filter(col("anomaly_rank") <= len(injected)).collect()
    assert {row[:9]: row.main_reason for row in top_rows} == injected


def test_every_clean_row_has_unique_anomaly_rank(spark, awkward_dir):
    ranked_df = queries.row_anomaly_scores(spark, awkward_dir)
    assert_same_rows(
        ranked_df.select(*SALES_SPEC.names), clean_export(spark, awkward_dir).collect()
    )
    rows = sorted(ranked_df.select("anomaly_rank", "anomaly_score").collect())
    assert [rank for rank, _ in rows] == list(range(1, len(rows) + 1))
    assert [score for _, score in rows] == sorted(
        (score for _, score in rows), reverse=True
    )


def test_deduplicates_corrupted_resends_and_keeps_originals(spark):
    rng = random.Random(0)
    sales = sorted(set(generate_ground_truth_sales(rng, 6000)))
    # Simulate the kinds of corruption found in resent records.
    corruptions = [
        lambda sale: replace_fields(sale, store_id=sale[0].lower()),
        lambda sale: replace_fields(sale, store_location=sale[1].replace("w", "")),
        lambda sale: replace_fields(sale, product_category=None),
        lambda sale: replace_fields(sale, product_id=sale[3][1:]),
        lambda sale: replace_fields(sale, mrp=sale[4] * 100),
        lambda sale: replace_fields(sale, sp=None),
    ]
    duplicates = [rng.choice(corruptions)(sale) for sale in rng.sample(sales, 300)]
    refunds = [
        (*s[:4], *[0.0 - amount for amount in s[4:8]], s[8]) for s in sales[::200]
    ]
    df = spark.createDataFrame([*sales, *duplicates, *refunds], SALES_SCHEMA)
    deduped = {
        row[:9]
        for row in resends.select_best_versions(resends.link_resends(df)).collect()
    }
    assert deduped >= {*sales, *refunds}
    assert len(deduped & set(duplicates)) <= 0.05 * len(duplicates)


def test_links_resends_regardless_of_corrupted_fields(spark):
    rng = random.Random(0)
    sales = sorted(set(generate_ground_truth_sales(rng, 6000)))
    # Synthetic key collisions: different goods with the same product id, store and date.
    collisions = [
        replace_fields(sale, product_category="Hats", cp=1.11)
        for sale in rng.sample(sales, 50)
    ]
    # Simulate corruption of the fields used as blocking keys.
    corruptions = [
        lambda sale: (*sale[:4], *[amount * 100 for amount in sale[4:8]], sale[8]),
        lambda sale: replace_fields(sale, discount=None, sp=None),
        lambda sale: replace_fields(sale, store_id=f"X{sale[0][1:]}"),
        lambda sale: replace_fields(
            sale, store_id=f"{sale[0][:-1]}{rng.choice('XYZ')}"
        ),
        lambda sale: replace_fields(sale, date=date(1970, 1, 1)),
    ]
    injected = [
        {corrupt(sale): sale for sale in rng.sample(sales, 50)}
        for corrupt in corruptions
    ]
    injected.append({replace_fields(sale, mrp=None): sale for sale in collisions})
    rows = [
        *sales,
        *collisions,
        *[duplicate for duplicates in injected for duplicate in duplicates],
    ]

    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    tables_before = set(scratch_dir.iterdir())
    linked_rows = resends.link_resends(
        spark.createDataFrame(rows, SALES_SCHEMA)
    ).collect()
    assert len(set(scratch_dir.iterdir()) - tables_before) <= 3
    sale_ids = {row[:9]: row.sale_id for row in linked_rows}
    merged = {row[:9] for row in linked_rows if row.link_probability}
    assert len({sale_ids[sale] for sale in sales}) == len(sales)
    assert all(
        len(merged & set(duplicates)) >= 0.9 * len(duplicates)
        for duplicates in injected
    )

    # If two distinct sales differ only in the corrupted field, either could be the original.
    def is_unambiguous(duplicate, original):
        get_intact_fields = itemgetter(
            *[i for i in range(9) if duplicate[i] == original[i]]
        )
        return (
            sum(
                get_intact_fields(sale) == get_intact_fields(duplicate)
                for sale in sales + collisions
            )
            == 1
        )

    for duplicates in injected:
        unambiguous_pairs = [
            pair for pair in duplicates.items() if is_unambiguous(*pair)
        ]
        assert (
            statistics.mean(sale_ids[a] == sale_ids[b] for a, b in unambiguous_pairs)
            >= 0.95
        )


def test_coincidental_matches_are_not_merged(spark):
    sales = generate_ground_truth_sales(random.Random(0), 12_000)
    intact = set(sales[:10_000])
    to_corrupt = set(sales[10_000:])
    rows = sorted(intact) + [
        replace_fields(sale, store_location=None) for sale in sorted(to_corrupt)
    ]
    linked_df = resends.link_resends(spark.createDataFrame(rows, SALES_SCHEMA))
    n_coincidental_matches = len(intact & to_corrupt)
    assert n_coincidental_matches > 300
    assert (
        linked_df.filter("link_probability IS NOT NULL").count()
        <= 0.1 * n_coincidental_matches
    )


def test_record_linkage_accounts_for_every_edge_case_row(spark, awkward_dir):
    rows = clean_export(spark, awkward_dir).union(
        clean(daily_feed(spark, awkward_dir), SALES_SPEC)
    )
    rows = set(rows.collect())
    deduped = link_damaged_duplicates(spark, awkward_dir).collect()
    assert len({row[:9] for row in deduped} & rows) == len(deduped)
    assert sum(row.n_versions for row in deduped) == len(rows)
    assert all(
        (row.n_versions > 1) == (row.link_probability is not None) for row in deduped
    )

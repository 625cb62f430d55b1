"""Test the spec-driven cleaner and basic DataFrame operators on synthetic dirty rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_physical_plan
from tidyload import CleaningSpec, ColumnSpec, clean
from tidyload.functions.text import digits_only, empty_to_null
from tidyload.operators import frames
from tidyload.plans.feeds import RAW_SCHEMA, SALES_SPEC, SALES_SCHEMA, clean_export

RAW_ROWS = [
    ("AB1", "Port Ash", "Toys", "0042", "$5", "$3", "$0", "$5", "2024-03-01"),
    ("AB1", "Port Ash", "Toys", "0042", "$5", "$3", "$0", "$5", "2024-03-01"),
    (" AB1 ", 'Port   Ash"', "Toys ", "0042^", "5.00", "3", "-$0", "$5.", "2024-03-01"),
    ("ab1", "Port Ash", "Toys", "0042", "$5", "$3", "$0", "$5", "2024-03-01"),
    ("AB1", "#?", " ", "7", None, "N/A", "", "1.2.3", "2024-3-1"),
    ("AB1", None, None, "7", None, None, None, None, None),
    ("  ", "Port Ash", "Toys", "0042", "$5", "$3", "$0", "$5", "2024-03-01"),
    ("AB1", "Port Ash", "Toys", "n/a", "$5", "$3", "$0", "$5", "2024-03-01"),
]
CLEAN_ROWS = [
    ("AB1", "Port Ash", "Toys", "0042", 5.0, 3.0, 0.0, 5.0, date(2024, 3, 1)),
    ("ab1", "Port Ash", "Toys", "0042", 5.0, 3.0, 0.0, 5.0, date(2024, 3, 1)),
    ("AB1", None, None, "7", None, None, None, None, None),
]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_sales_are_repaired_then_filtered_then_deduplicated(spark, n_partitions):
    cleaned_df = clean(
        spark.createDataFrame(RAW_ROWS, RAW_SCHEMA).repartition(n_partitions),
        SALES_SPEC,
    )
    assert ", ".join(map(" ".join, cleaned_df.dtypes)) == SALES_SCHEMA
    assert_same_rows(cleaned_df, CLEAN_ROWS)


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = clean_export(spark, odd_dir)
    strings_df = cleaned_df.select(
        *[col(name).cast("string") for name in cleaned_df.columns]
    )
    assert_same_rows(
        clean(strings_df.toDF(*SALES_SPEC.raw_names), SALES_SPEC), cleaned_df.collect()
    )


def test_cleaning_plan_has_one_shuffle_one_key_repair_and_no_python_udfs(
    spark, odd_dir
):
    plan = get_physical_plan(clean_export(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_replace(product_id") == 1
    assert "Python" not in plan


def test_spec_supports_arbitrary_schemas_and_column_names(spark):
    spec = CleaningSpec(
        [
            ColumnSpec("name"),
            ColumnSpec("tel.no", [digits_only, empty_to_null], source="Tel. `1`"),
        ],
        keys=["tel.no"],
    )
    raw_df = spark.createDataFrame([("1-2", "a", 1), ("12", "a", 2), ("-", "b", 3)])
    assert_same_rows(
        clean(raw_df.toDF("Tel. `1`", "name", "unused"), spec), [("a", "12")]
    )


def test_spec_without_keys_drops_only_duplicates(spark):
    raw_df = spark.createDataFrame([(None,), (None,), ("a",)], "name string")
    assert_same_rows(
        clean(raw_df, CleaningSpec([ColumnSpec("name")])), [(None,), ("a",)]
    )


def test_spec_rejects_duplicate_and_unknown_columns():
    with pytest.raises(ValueError, match="repeat"):
        CleaningSpec([ColumnSpec("a"), ColumnSpec("a")])
    with pytest.raises(ValueError, match="not among"):
        CleaningSpec([ColumnSpec("a")], keys=["b"])
    with pytest.raises(ValueError, match="not among"):
        SALES_SPEC.with_rules(price=[])


def test_normalize_names_applies_overrides_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)])
    raw_df = df.toDF("STORE_ID", " List Price ($)", "Date")
    renamed_df = frames.normalize_names(raw_df, {"Date": "day"})
    assert renamed_df.columns == ["store_id", "list_price", "day"]
    with pytest.raises(ValueError, match="distinct"):
        frames.normalize_names(df.toDF("a b", "A_B", "c"))


def test_preview_orders_nulls_last_without_a_full_sort(spark):
    df = spark.createDataFrame([(None,), ("b",), ("B",), ("a",)], "name string")
    preview_df = frames.preview(df, 3, order_by=["name"])
    assert [row.name for row in preview_df.collect()] == ["B", "a", "b"]
    assert "TakeOrderedAndProject" in get_physical_plan(preview_df)
    assert frames.preview(df, 2).count() == 2

"""Test that dropping partial duplicates adds little overhead for other rows. Data is synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.many_sales import generate_sales
from tests.support import assert_same_rows, measured_work
from tidyload.operators.covering import drop_covered_rows
from tidyload.plans.feeds import SALES_SPEC
from tidyload.scratch import materialize


def with_null_amount(sales_df, amount_col):
    return sales_df.withColumn(amount_col, lit(None).cast("double"))


def test_scans_full_table_at_most_three_times(spark):
    complete_df = generate_sales(spark, n_products=200, n_days=100)
    sales_df = materialize(
        complete_df.union(
            with_null_amount(complete_df.filter("date = '2024-01-01'"), "cp")
        )
    )
    with measured_work(spark) as metrics:
        actual_rows = drop_covered_rows(sales_df, SALES_SPEC.keys).collect()
    assert_same_rows(complete_df, actual_rows)
    assert metrics.read_rows < 3.5 * sales_df.count()


def test_tables_without_incomplete_rows_are_unchanged(spark):
    df = spark.createDataFrame([("k", 1), ("k", 1), (None, 2)], "key string, a int")
    for input_df in (df, df.select("key"), df.limit(0)):
        assert_same_rows(drop_covered_rows(input_df, ["key"]), input_df.collect())

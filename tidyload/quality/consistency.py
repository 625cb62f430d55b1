"""Consistency checks on clean sales: within a row, across rows and against the store directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, when

from tidyload.operators.frames import stack
from tidyload.operators.frequencies import (
    most_frequent,
    exact_percentile,
    count_rows_where,
    value_counts,
)
from tidyload.operators.lookup import lookup_join
from tidyload.operators.ordering import add_running_total
from tidyload.operators.timelines import mark_days_in_periods
from tidyload.plans.feeds import AMOUNTS, has_mixed_signs, is_unbalanced
from tidyload.scratch import materialize


def find_amount_violations(sales: DataFrame) -> DataFrame:
    """Return one row per sale and violated amount rule (``rule_name``). Nulls violate no rule."""
    mrp, cp, discount, sp = map(col, AMOUNTS)
    rules = {
        "sp_mismatch": is_unbalanced(),
        "mixed_signs": has_mixed_signs(),
        "discount_above_mrp": (mrp > 0) & (discount > mrp),
        "below_cost": (sp > 0) & (cp > sp),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return sales.withColumn("rule_name", explode(violations)).filter(
        isnotnull("rule_name")
    )


def find_conflicting_values(
    df: DataFrame, dependencies: Mapping[str, str]
) -> DataFrame:
    """Find keys that violate a key-to-value functional dependency, in a single pass."""
    pairs = [
        {"key_column": lit(key_col), "key_value": col(key_col), "value": col(value_col)}
        for key_col, value_col in dependencies.items()
    ]
    unpivoted = stack(df, pairs).filter(col("value").isNotNull())
    by_key = value_counts(unpivoted, *unpivoted.columns).groupBy(
        "key_column", "key_value"
    )
    return by_key.agg(
        count("*").alias("n_values"),
        F.sum("n_rows").alias("n_rows"),
        most_frequent("value").alias("top_value"),
        F.max("n_rows").alias("top_rows"),
    ).filter(col("n_values") > 1)


def check_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Assign a ``status`` to each store in either input, and count its sales while closed."""
    days = value_counts(sales, "store_id", "date")
    days = mark_days_in_periods(
        days, stores, "store_id", "date", "opened_on", "closed_on"
    )
    sales_counts = days.groupBy("store_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count_rows_where(~col("in_period")).alias("shut_rows"),
    )
    directory_counts = stores.groupBy("store_id").agg(count("*").alias("n_entries"))
    is_unlisted = col("n_entries") == 0
    status = (
        when(is_unlisted, "unlisted")
        .when(col("n_rows") == 0, "no_sales")
        .when(col("shut_rows") > 0, "sold_while_shut")
        .otherwise("ok")
    )
    shut_rows = when(is_unlisted, 0).otherwise(col("shut_rows"))
    joined = directory_counts.join(sales_counts, "store_id", "full").fillna(0)
    return joined.withColumns({"shut_rows": shut_rows, "status": status})


def find_price_outliers(
    sales: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Return sales with a list price above ``median_mrp * factor`` or below ``median_mrp / factor``.

    The median is per product. Only positive prices are considered, and only for products with at
    least ``min_rows`` of them.
    """
    mrp, median = col("mrp"), col("median_mrp")
    priced_sales = materialize(sales.filter(mrp > 0))
    price_counts = value_counts(priced_sales, "product_id", "mrp")
    medians = (
        add_running_total(price_counts, ["product_id"], ["mrp"], col("n_rows"))
        .filter(col("total") >= min_rows)
        .groupBy("product_id")
        .agg(exact_percentile("mrp", 50).alias("median_mrp"))
    )
    with_median = lookup_join(priced_sales, medians, ["product_id"], "inner")
    return with_median.filter((mrp > median * factor) | (mrp < median / factor))

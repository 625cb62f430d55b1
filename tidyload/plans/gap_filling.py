"""Impute missing values in cleaned sales rows. Non-null values are never changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tidyload.operators.frequencies import most_frequent, value_counts
from tidyload.operators.lookup import lookup_join
from tidyload.scratch import ensure_materialized


def fill_amounts(sales_df: DataFrame) -> DataFrame:
    """Derive a single null amount from ``sp = mrp - discount`` and record its name in ``filled``."""
    mrp = col("mrp")
    discount = col("discount")
    sp = col("sp")
    derived = {"mrp": sp + discount, "discount": mrp - sp, "sp": mrp - discount}
    imputed_names = [
        when(isnull(name) & value.isNotNull(), name) for name, value in derived.items()
    ]
    amounts = {name: coalesce(name, value) for name, value in derived.items()}
    return sales_df.withColumns({**amounts, "filled": coalesce(*imputed_names)})


def fill_text(sales_df: DataFrame) -> DataFrame:
    """Impute null locations with the mode per store, and null categories with the mode per product.

    ``location_filled`` and ``category_filled`` flag imputed values. Only incomplete rows are joined.
    """
    sales_df = ensure_materialized(sales_df)
    has_missing_text = isnull("store_location") | isnull("product_category")
    imputed_df = (
        sales_df.filter(has_missing_text)
        .transform(
            _fill_with_mode, sales_df, "store_id", "store_location", "location_filled"
        )
        .transform(
            _fill_with_mode,
            sales_df,
            "product_id",
            "product_category",
            "category_filled",
        )
    )
    default_flags = {"location_filled": lit(False), "category_filled": lit(False)}
    return (
        sales_df.filter(~has_missing_text)
        .withColumns(default_flags)
        .unionByName(imputed_df)
    )


def _fill_with_mode(
    rows: DataFrame, evidence: DataFrame, key: str, value: str, flag: str
) -> DataFrame:
    counts_df = value_counts(evidence.filter(col(value).isNotNull()), key, value)
    modes_df = counts_df.groupBy(key).agg(most_frequent(value).alias("_usual"))
    updates = {
        value: coalesce(value, "_usual"),
        flag: isnull(value) & isnotnull("_usual"),
    }
    return lookup_join(rows, modes_df, [key]).withColumns(updates).drop("_usual")

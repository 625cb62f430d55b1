"""Audits of how the cleaning rules affect raw sales rows.

Each audit first counts the distinct raw values or rows, so a rule runs once per distinct input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, when

from tidyload.functions.dates import recover_date
from tidyload.functions.money import NON_NUMERIC_PATTERN, is_plain_money, parse_money
from tidyload.operators.cleaner import CleaningSpec, repair
from tidyload.operators.frames import all_not_null, require_keys
from tidyload.operators.frequencies import (
    value_counts_per_column,
    count_rows_where,
    value_counts,
    add_missing_column_rows,
)
from tidyload.plans.feeds import AMOUNTS, SALES_SPEC

PRODUCT_ID_DIGITS = 8


def count_repair_effects(raw_df: DataFrame) -> DataFrame:
    """Count each column's null, lost (nulled by repair), altered, intact and distinct values."""
    col_name = col("column_name")
    raw_value = col("raw")
    repaired = col("repaired")
    repair_exprs = [
        when(col_name == rule.name, rule.apply(raw_value).cast("string"))
        for rule in SALES_SPEC.columns
    ]
    frequencies = value_counts_per_column(
        raw_df.select(*SALES_SPEC.raw_names).toDF(*SALES_SPEC.names),
        SALES_SPEC.names,
        "raw",
    )
    frequencies = frequencies.withColumn("repaired", coalesce(*repair_exprs))
    is_altered = when(
        col_name.isin(*AMOUNTS), raw_value.rlike(NON_NUMERIC_PATTERN)
    ).otherwise(repaired != raw_value)
    count_exprs = {
        "n_null": count_rows_where(raw_value.isNull()),
        "n_lost": count_rows_where(raw_value.isNotNull() & repaired.isNull()),
        "n_altered": count_rows_where(repaired.isNotNull() & is_altered),
        "n_intact": count_rows_where(repaired.isNotNull() & ~is_altered),
        "distinct_raw": count(raw_value),
    }
    effects = (
        frequencies.groupBy("column_name", "repaired")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("column_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count(repaired).alias("distinct_repaired"),
        )
    )
    return add_missing_column_rows(effects, SALES_SPEC.names)


def audit_location_repairs(raw_df: DataFrame) -> DataFrame:
    """List each raw location with its repaired value, and whether it loses non-ASCII characters."""
    raw_value = col("raw_location")
    locations = value_counts(raw_df, col("store_location").alias("raw_location"))
    return locations.filter(raw_value.isNotNull()).select(
        raw_value,
        SALES_SPEC["store_location"].apply(raw_value).alias("store_location"),
        "n_rows",
        raw_value.rlike(r"\P{ASCII}").alias("lost_non_ascii"),
    )


def audit_product_id_repairs(raw_df: DataFrame) -> DataFrame:
    """Count each repaired id's rows, raw variants, and rows with concatenated digit groups."""
    raw_value = col("raw")
    variants = value_counts(raw_df, col("product_id").alias("raw"))
    return (
        variants.groupBy(SALES_SPEC["product_id"].apply(raw_value).alias("product_id"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_spellings"),
            count_rows_where(raw_value.rlike(r"\d\D++\d")).alias("n_glued"),
        )
        .filter(col("product_id").isNotNull())
        .withColumn("well_formed", length("product_id") == PRODUCT_ID_DIGITS)
    )


def find_nonstandard_amounts(raw_df: DataFrame) -> DataFrame:
    """List each amount string in a nonstandard format, with its parsed value."""
    raw_value = col("raw_text")
    nonstandard = raw_df.unpivot([], list(AMOUNTS), "column_name", "raw_text").filter(
        ~is_plain_money(raw_value)
    )
    return value_counts(nonstandard, "column_name", raw_value).select(
        "column_name", raw_value, parse_money(raw_value).alias("amount"), "n_rows"
    )


def find_unparseable_dates(raw_df: DataFrame) -> DataFrame:
    """List each date string that the standard rule cannot parse, with the recovered date if any."""
    raw_value = col("raw_text")
    raw_dates = raw_df.select(col("sale_date").alias("raw_text"))
    unparseable = raw_dates.filter(
        raw_value.isNotNull() & SALES_SPEC["date"].apply(raw_value).isNull()
    )
    recovered = recover_date(raw_value).alias("recovered_date")
    return value_counts(unparseable, raw_value).select(raw_value, recovered, "n_rows")


def find_duplicate_groups(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """List clean rows derived from multiple raw rows, with ``n_copies`` and ``n_spellings``."""
    return require_keys(_count_copies(raw_df, spec), spec.keys).filter(
        col("n_copies") > 1
    )


def count_removal_reasons(raw_df: DataFrame, spec: CleaningSpec, by: str) -> DataFrame:
    """Break down each ``by`` group's raw row count into missing-key, duplicate and clean rows."""
    has_keys = all_not_null(spec.keys)
    n_copies = col("n_copies")
    n_variants = col("n_spellings")
    grouped = _count_copies(raw_df, spec).groupBy(by)
    return grouped.agg(
        F.sum(n_copies).alias("raw_rows"),
        F.sum(when(has_keys, 0).otherwise(n_copies)).alias("keyless_rows"),
        F.sum(when(has_keys, n_copies - n_variants).otherwise(0)).alias(
            "exact_duplicates"
        ),
        F.sum(when(has_keys, n_variants - 1).otherwise(0)).alias("repaired_duplicates"),
        count_if(has_keys).alias("clean_rows"),
    )


def _count_copies(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    variants = repair(value_counts(raw_df, *spec.raw_names), spec, keep=["n_rows"])
    return variants.groupBy(*spec.names).agg(
        F.sum("n_rows").alias("n_copies"), count("*").alias("n_spellings")
    )

"""Approximate query jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tidyload.estimates import sketches
from tidyload.operators.bloom import build_bloom_filter, probe_bloom_filter
from tidyload.operators.cleaner import repair_and_require_keys
from tidyload.plans.feeds import (
    AMOUNTS,
    SALES_SPEC,
    clean_export,
    daily_feed,
    raw_export,
)
from tidyload.scratch import new_scratch_path
from tidyload.sources.parquet import ParquetTarget


def approx_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, to well within 2%, how many rows a load of the export would keep and remove."""
    return sketches.estimate_row_counts(raw_export(spark, data_dir), SALES_SPEC)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product sketches and estimate distinct products per store-week, store and overall."""
    sales = repair_and_require_keys(raw_export(spark, data_dir), SALES_SPEC)
    target = ParquetTarget(new_scratch_path(spark, "product-sketches"))
    target.replace(sketches.build_weekly_product_sketches(sales))
    return sketches.estimate_distinct_products(target.read(spark))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each amount column per category."""
    return sketches.estimate_quantiles(
        clean_export(spark, data_dir), "product_category", AMOUNTS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's ten most frequent values, such as hot keys and placeholders."""
    return sketches.estimate_frequent_values(raw_export(spark, data_dir))


def already_loaded_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the clean export and flag arrivals that may already be loaded."""
    export = raw_export(spark, data_dir)
    target = ParquetTarget(new_scratch_path(spark, "loaded-rows-filter"))
    target.replace(
        build_bloom_filter(
            repair_and_require_keys(export, SALES_SPEC),
            SALES_SPEC.names,
            export.count(),
        )
    )
    arrivals = repair_and_require_keys(
        daily_feed(spark, data_dir), SALES_SPEC, keep=["arrival_id"]
    )
    flagged_df = probe_bloom_filter(
        arrivals, SALES_SPEC.names, target.read(spark), "maybe_loaded"
    )
    return flagged_df.select("arrival_id", "maybe_loaded")

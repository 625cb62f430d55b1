"""Incremental jobs that run against a directory of tables.

The logged feeds are applied to scratch tables in three batches. The last batch is then replayed
under a new name, which leaves the data unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from tidyload.incremental import prices, sales_tables
from tidyload.operators.cleaner import clean, repair_and_require_keys
from tidyload.plans.feeds import (
    PRICE_UPDATES_SPEC,
    SALES_SPEC,
    clean_export,
    daily_feed,
    get_first_arrivals,
)
from tidyload.scratch import new_scratch_path
from tidyload.sources.parquet import ParquetTarget, read_table, write_partitioned


def backfill_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean export by date, then overwrite only partitions with new daily feed rows."""
    path = new_scratch_path(spark, "sales-by-date")
    write_partitioned(clean_export(spark, data_dir), path, ["date"])
    return sales_tables.backfill_dates(
        clean(daily_feed(spark, data_dir), SALES_SPEC), path
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of product prices and their validity periods, then read it back."""
    target = ParquetTarget(new_scratch_path(spark, "price-history"))
    target.replace(prices.build_price_history(_read_price_updates(spark, data_dir)))
    return target.read(spark)


def list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the list price on each clean sale with the head office price as of the sale date."""
    return prices.check_list_prices(
        clean_export(spark, data_dir), _read_price_updates(spark, data_dir)
    )


def _read_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repair price updates. Duplicates are kept because every job here deduplicates."""
    return repair_and_require_keys(
        read_table(spark, data_dir, "price_updates"), PRICE_UPDATES_SPEC
    )

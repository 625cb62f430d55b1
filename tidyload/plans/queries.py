"""Cleaning and load jobs over a directory of tables. Loads write to scratch and are read back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tidyload.operators.cleaner import clean
from tidyload.operators.covering import drop_covered_rows
from tidyload.operators.frames import preview
from tidyload.plans import gap_filling, guarded_loads
from tidyload.plans.feeds import (
    PRICE_UPDATES_SPEC,
    SALES_SPEC,
    SALES_HEADER,
    SALES_RECOVERY_SPEC,
    STORES_SPEC,
    clean_export,
    daily_feed,
    raw_export,
)
from tidyload.scratch import new_scratch_path
from tidyload.sources.csv_files import CsvLocation
from tidyload.sources.parquet import ParquetTarget, read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sales export into typed rows, dropping duplicates and rows with null keys."""
    return clean_export(spark, data_dir)


def clean_with_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, also parsing decimal commas, refund notations and other date formats."""
    return clean(raw_export(spark, data_dir), SALES_RECOVERY_SPEC)


def clean_store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the store directory, which has Unicode names and day-first dates."""
    return clean(read_table(spark, data_dir, "store_directory"), STORES_SPEC)


def clean_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the price feed, keeping one row per update with a product id and an effective date."""
    return clean(read_table(spark, data_dir, "price_updates"), PRICE_UPDATES_SPEC)


def fill_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a missing list price, discount or selling price from the other two."""
    return gap_filling.fill_amounts(clean_export(spark, data_dir))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing location or category with the mode for its store or product."""
    return gap_filling.fill_text(clean_export(spark, data_dir))


def drop_partial_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned rows that duplicate a more complete row apart from their missing values."""
    return drop_covered_rows(clean_export(spark, data_dir), SALES_SPEC.keys)


def land_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export unchanged to the landing zone as CSV, and read it back."""
    return _land_export(spark, data_dir).read(spark, SALES_SPEC.raw_names)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily feed, and return the quarantined raw rows with their rejection reasons."""
    target = ParquetTarget(new_scratch_path(spark, "sales"))
    quarantine = ParquetTarget(new_scratch_path(spark, "quarantine"))
    guarded_loads.load_and_quarantine(daily_feed(spark, data_dir), target, quarantine)
    return quarantine.read(spark)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily deliveries that pass the quality gate, and return each day's result."""
    return guarded_loads.publish_passing_deliveries(
        daily_feed(spark, data_dir),
        target=new_scratch_path(spark, "published"),
        held_back=new_scratch_path(spark, "held-back"),
    )


def _land_export(spark: SparkSession, data_dir: str) -> CsvLocation:
    landing = CsvLocation(new_scratch_path(spark, "landing"))
    landing.land(raw_export(spark, data_dir), SALES_HEADER)
    return landing

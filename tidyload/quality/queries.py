"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyload.functions.money import HALF_CENT
from tidyload.operators.cleaner import repair_and_require_keys
from tidyload.operators.clipping import ClipRule, sigma_clip
from tidyload.operators.timelines import find_date_gaps
from tidyload.plans.feeds import (
    SALES_SPEC,
    TEXT_COLUMNS,
    clean_export,
    daily_feed,
    raw_export,
)
from tidyload.plans.queries import clean_store_directory
from tidyload.quality import consistency, deliveries, profiles, repair_audits, sampling


def repair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export values that cleaning preserves, alters or sets to null, per column."""
    return repair_audits.count_repair_effects(raw_export(spark, data_dir))


def location_repair_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location to its repaired value, and flag those losing non-ASCII characters."""
    return repair_audits.audit_location_repairs(raw_export(spark, data_dir))


def product_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw variants of each product id, and flag ids that may be cleaning artifacts."""
    return repair_audits.audit_product_id_repairs(raw_export(spark, data_dir))


def money_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nonstandard amount strings with their parsed values, to expose silent parsing errors."""
    return repair_audits.find_nonstandard_amounts(raw_export(spark, data_dir))


def date_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date strings that cleaning sets to null, and which ones lenient parsing recovers."""
    return repair_audits.find_unparseable_dates(raw_export(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated sales with the number of distinct raw variants of each."""
    return repair_audits.find_duplicate_groups(raw_export(spark, data_dir), SALES_SPEC)


def removal_reasons_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's dropped rows: missing key, exact duplicate, or duplicate after repair."""
    return repair_audits.count_removal_reasons(
        raw_export(spark, data_dir), SALES_SPEC, by="store_id"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each column of the clean sales."""
    return profiles.profile_columns(clean_export(spark, data_dir))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patterns of letters, digits and symbols in each raw column of the export."""
    return profiles.profile_value_patterns(raw_export(spark, data_dir))


def amount_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clean sales whose four amounts are inconsistent with each other."""
    return consistency.find_amount_violations(clean_export(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with more than one clean location and products with more than one category."""
    dependencies = {"store_id": "store_location", "product_id": "product_category"}
    return consistency.find_conflicting_values(
        clean_export(spark, data_dir), dependencies
    )


def store_directory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stores that are not in the directory, have no sales, or have sales while closed."""
    stores = clean_store_directory(spark, data_dir)
    return consistency.check_stores(clean_export(spark, data_dir), stores)


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no sales between each store's first and last sale."""
    return find_date_gaps(
        repair_and_require_keys(raw_export(spark, data_dir), SALES_SPEC),
        "store_id",
        "date",
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list prices above four times, or below a quarter of, their product's median."""
    return consistency.find_price_outliers(clean_export(spark, data_dir))


def clipped_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's list price range by 3-sigma clipping until convergence."""
    priced_sales = clean_export(spark, data_dir).filter(col("mrp") > 0)
    ranges = sigma_clip(
        priced_sales, "product_id", "mrp", ClipRule(sigmas=3, slack=HALF_CENT)
    )
    return ranges.withColumnsRenamed(
        {
            "low": "low_mrp",
            "high": "high_mrp",
            "mean": "mean_mrp",
            "n_passes": "n_rounds",
        }
    )


def reconcile_export_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean sales found in the export, the daily feed, or both, per store and day."""
    return deliveries.reconcile(
        *_load_export_and_feed(spark, data_dir), by=["store_id", "date"]
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each string column's distribution drift from the export to the feed."""
    return deliveries.measure_drift(
        *_load_export_and_feed(spark, data_dir), TEXT_COLUMNS
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's arrival delay in days, which determines a reload's lookback window."""
    return deliveries.summarize_arrival_delays(daily_feed(spark, data_dir))


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``size`` raw arrivals per store, reproducibly for a given ``seed``."""
    store_id = SALES_SPEC["store_id"].apply(col("store_id"))
    arrivals = daily_feed(spark, data_dir).select("arrival_id", *SALES_SPEC.raw_names)
    return sampling.stratified_sample(arrivals, store_id, "arrival_id", size, seed)


def _load_export_and_feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        repair_and_require_keys(read(spark, data_dir), SALES_SPEC)
        for read in (raw_export, daily_feed)
    ]

"""Sales report queries over a data directory, each computed directly from the raw export."""

from pyspark.sql import DataFrame, SparkSession

from tidyload.plans.feeds import clean_export
from tidyload.reports import sales


def daily_store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's sales, revenue, discounts and profit per day."""
    return sales.aggregate_daily_store_profit(clean_export(spark, data_dir))


def location_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, stores and revenue per location and category, with subtotals and a total."""
    return sales.rollup_locations(clean_export(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's top ten products by sales count."""
    return sales.rank_top_products(clean_export(spark, data_dir))

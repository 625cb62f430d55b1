"""Sales reports. Each clean row is one item sold, and refunds have negative amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnull,
    when,
)

from tidyload.operators.ordering import top_n_per_group


def aggregate_daily_store_profit(sales: DataFrame) -> DataFrame:
    """Aggregate sales count, revenue, discounts and profit per store and day.

    Profit only includes rows that have both a selling price and a cost price.
    """
    return sales.groupBy("store_id", "date").agg(
        count("*").alias("n_sales"),
        F.sum("sp").alias("revenue"),
        F.sum("discount").alias("discounts"),
        F.sum(col("sp") - col("cp")).alias("profit"),
    )


def rollup_locations(sales: DataFrame) -> DataFrame:
    """Roll up sales by location and category; ``grain`` identifies the aggregation level.

    Pre-aggregating per store avoids expanding every sales row for each rollup level.
    """
    per_store = sales.groupBy("store_location", "product_category", "store_id").agg(
        count("*").alias("n_sales"), F.sum("sp").alias("revenue")
    )
    grain = (
        when(grouping("store_location") == 1, "total")
        .when(grouping("product_category") == 1, "location")
        .otherwise("category")
    )
    totals = per_store.rollup("store_location", "product_category").agg(
        grain.alias("grain"),
        F.sum("n_sales").alias("n_sales"),
        count_distinct("store_id").alias("n_stores"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def rank_top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Rank each store's top ``n`` products by sales count, excluding refunds."""
    non_refunds = sales.filter(isnull("sp") | (col("sp") >= 0))
    sales_counts = non_refunds.groupBy("store_id", "product_id").agg(
        count("*").alias("n_sales")
    )
    ranked = top_n_per_group(
        sales_counts,
        ["store_id"],
        [desc("n_sales"), "product_id"],
        n,
        rank="sales_rank",
    )
    return ranked.select("store_id", "sales_rank", "product_id", "n_sales")

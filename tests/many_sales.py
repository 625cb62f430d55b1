"""Synthetic sales data large enough to measure a job's scan and shuffle volume."""

from tidyload.operators.lookup import BROADCAST_BYTES_SETTING

# Large enough to broadcast a Bloom filter of a few thousand keys, but not a 200-row table.
LOW_BROADCAST_THRESHOLD_CONF = {
    BROADCAST_BYTES_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_sales(spark, n_products, n_days):
    """Generate one sale per product per day for a single store, starting on 2024-01-01."""
    ids_df = spark.range(n_products * n_days, numPartitions=2)
    return ids_df.selectExpr(
        f"id div {n_days} AS n", f"int(id % {n_days}) AS day"
    ).selectExpr(
        "'AB0001' AS store_id",
        "'Port Ash' AS store_location",
        "'Toys' AS product_category",
        "string(10000000 + n) AS product_id",
        "double(10 + n) AS mrp",
        "double(5 + n) AS cp",
        "double(1) AS discount",
        "double(9 + n) AS sp",
        "date_add(DATE '2024-01-01', day) AS date",
    )

"""Daily feed checks: reconciliation and drift against the full export, and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, datediff, try_divide

from tidyload.operators.comparison import compare_presence
from tidyload.operators.frequencies import (
    exact_percentile,
    count_rows_where,
    value_counts,
    add_missing_column_rows,
)
from tidyload.plans.feeds import LATE_AFTER_DAYS, get_first_arrivals


def reconcile(export: DataFrame, feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the distinct rows found only in the export, only in the feed, and in both, per group."""
    in_export = col("in_left")
    in_feed = col("in_right")
    grouped = compare_presence(export, feed).groupBy(*by)
    return grouped.agg(
        count_if(~in_feed).alias("export_only"),
        count_if(~in_export).alias("feed_only"),
        count_if(in_export & in_feed).alias("in_both"),
    )


def measure_drift(
    baseline: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each string column's distribution between the distinct rows of two tables.

    Returns the ``new_values`` and ``gone_values`` counts, and the total variation ``distance``
    from 0 (identical distributions) to 1 (disjoint), which is null if either input is empty.
    """
    flags = ["in_left", "in_right"]
    unpivoted = compare_presence(baseline, feed).unpivot(
        flags, list(columns), "column_name", "value"
    )
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        count_if("in_left").alias("n_base"), count_if("in_right").alias("n_feed")
    )
    column_totals = frequencies.groupBy("column_name").agg(
        F.sum("n_base").alias("all_base"), F.sum("n_feed").alias("all_feed")
    )
    proportion_diff = try_divide("n_base", "all_base") - try_divide(
        "n_feed", "all_feed"
    )
    drift = (
        frequencies.join(broadcast(column_totals), "column_name")
        .groupBy("column_name")
        .agg(
            count_if(col("n_base") == 0).alias("new_values"),
            count_if(col("n_feed") == 0).alias("gone_values"),
            (F.sum(F.abs(proportion_diff)) / 2).alias("distance"),
        )
    )
    return add_missing_column_rows(drift, columns)


def summarize_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Summarize the delay in days from sale to first arrival per store, ignoring redeliveries."""
    delay = col("delay")
    dated = get_first_arrivals(arrivals).filter(col("date").isNotNull())
    delay_counts = value_counts(
        dated, "store_id", datediff("arrived_on", "date").alias("delay")
    )
    # Delays are whole days, so the date range bounds the size of each window partition.
    store_window = Window.partitionBy("store_id")
    totals = {
        "running": F.sum("n_rows").over(store_window.orderBy(delay)),
        "total": F.sum("n_rows").over(store_window),
    }
    by_store = delay_counts.withColumns(totals).groupBy("store_id")
    return by_store.agg(
        F.sum("n_rows").alias("n_rows"),
        count_rows_where(delay > LATE_AFTER_DAYS).alias("late_rows"),
        count_rows_where(delay < 0).alias("future_rows"),
        exact_percentile("delay", 50).alias("median_delay"),
        exact_percentile("delay", 95).alias("p95_delay"),
    )

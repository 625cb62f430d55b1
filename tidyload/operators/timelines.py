"""Per-key time series operators: date gaps, as-of joins, period checks and sessionization.

Each first reduces its input to one row per key and date or time bucket. Window size is then bounded
by the time range, however many rows a key has, and no range join is needed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    last,
    lit,
    struct,
    when,
)

from tidyload.operators.lookup import lookup_join


def find_date_gaps(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the gaps between each key's dates as ``gap_start``, ``gap_end`` and ``n_days``."""
    dates_df = df.filter(col(date_col).isNotNull()).select(key, date_col).distinct()
    prev_date = lag(date_col).over(Window.partitionBy(key).orderBy(date_col))
    return dates_df.select(
        key,
        date_add(prev_date, 1).alias("gap_start"),
        date_sub(date_col, 1).alias("gap_end"),
        (datediff(date_col, prev_date) - 1).alias("n_days"),
    ).filter(col("n_days") > 0)


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, date_col: str, since: str
) -> DataFrame:
    """Add the struct ``in_force``: the key's latest version with ``since`` on or before the date.

    ``versions_df`` has one row per key and ``since``. ``df`` is read twice, so materialize it first.
    """
    value_cols = [name for name in versions_df.columns if name != key]
    changes_df = versions_df.select(
        key, col(since).alias(date_col), struct(*value_cols).alias("_version")
    )
    probes_df = df.filter(col(date_col).isNotNull()).select(key, date_col).distinct()
    timeline_df = changes_df.unionByName(probes_df, allowMissingColumns=True)
    is_probe = col("_version").isNull()
    latest_version = last("_version", ignorenulls=True).over(
        _cumulative_window([key], date_col, is_probe)
    )
    as_of_df = (
        timeline_df.withColumn("in_force", latest_version)
        .filter(is_probe)
        .drop("_version")
    )
    return lookup_join(
        df, as_of_df.filter(col("in_force").isNotNull()), [key, date_col]
    )


def mark_days_in_periods(
    dates_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add ``in_period``, which is true if the date falls within any of its key's periods.

    ``dates_df`` has one row per key and date. Periods run from ``start_col`` to ``end_col``
    inclusive, and a null bound is open-ended. The flag is null for a null date.
    """
    valid_periods_df = periods_df.filter(
        coalesce(col(start_col) <= col(end_col), lit(True))
    )
    starts_df = valid_periods_df.select(
        key, col(start_col).alias(date_col), lit(1).alias("_change")
    )
    ends_df = valid_periods_df.filter(col(end_col).isNotNull()).select(
        key, date_add(end_col, 1).alias(date_col), lit(-1).alias("_change")
    )
    changes_df = (
        starts_df.unionByName(ends_df)
        .groupBy(key, date_col)
        .agg(F.sum("_change").alias("_change"))
    )
    is_probe = col("_change").isNull()
    n_open_periods = F.sum("_change").over(
        _cumulative_window([key], asc_nulls_first(date_col), is_probe)
    )
    in_period = when(col(date_col).isNotNull(), coalesce(n_open_periods, lit(0)) > 0)
    timeline_df = dates_df.unionByName(changes_df, allowMissingColumns=True)
    return (
        timeline_df.withColumn("in_period", in_period).filter(is_probe).drop("_change")
    )


def aggregate_activity_spans(
    df: DataFrame, key: str, time_col: str, session_gap: timedelta
) -> DataFrame:
    """Aggregate rows to ``first_at``, ``last_at`` and ``n_rows`` per key and tumbling window.

    Each window is ``session_gap`` long, so a span never crosses a session boundary.
    """
    time_bucket = F.window(time_col, f"{int(session_gap.total_seconds())} seconds")
    spans_df = df.groupBy(key, time_bucket).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("n_rows"),
    )
    return spans_df.drop("window")


def merge_spans(spans_df: DataFrame, key: str, session_gap: timedelta) -> DataFrame:
    """Merge a key's spans into sessions where they overlap or are at most ``session_gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_starts", col("first_at") > prev_max_end + lit(session_gap)
        )
        .withColumn("_session", count_if("_starts").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("_session")
    )


def _cumulative_window(keys: Sequence[str], *order_by) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

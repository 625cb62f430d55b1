"""Running totals and lags over groups that may be too large for one task.

A window sends a whole group to one task. These operators range-partition the rows first and run
windows within each partition. The state a group carries between partitions is computed separately:
only one group can span each boundary, so that table has at most two rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tidyload.operators.lookup import join_null_safe
from tidyload.scratch import materialize


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add each group's inclusive ``running`` sum and ``total`` of an integer ``weight``.

    With a weight of 1, ``running`` is the row number. Rows tied on ``order_by`` share a partition
    and are sorted by ``tie_breakers``, which may be wide as they are not sampled for range bounds.
    """
    partitioned_df = _partition_by_range(
        df.withColumn("_weight", weight), keys, order_by
    )
    group_window = Window.partitionBy(*keys)
    carryover_df = _get_cross_partition_groups(
        partitioned_df.groupBy(*keys, "_slice").agg(F.sum("_weight").alias("_weight")),
        keys,
        _before=F.sum("_weight").over(group_window.orderBy("_slice")) - col("_weight"),
        _total=F.sum("_weight").over(group_window),
    )
    local_window = Window.partitionBy(*keys, "_slice")
    running_window = local_window.orderBy(*order_by, *tie_breakers).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return join_null_safe(
        partitioned_df, carryover_df, [*keys, "_slice"], "left"
    ).select(
        *df.columns,
        (coalesce("_before", lit(0)) + F.sum("_weight").over(running_window)).alias(
            "running"
        ),
        coalesce("_total", F.sum("_weight").over(local_window)).alias("total"),
    )


def add_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the group's previous ``value_col`` as ``output_col``. ``order_by`` must have no ties."""
    partitioned_df = _partition_by_range(df, keys, order_by)
    carryover_df = _get_cross_partition_groups(
        partitioned_df.groupBy(*keys, "_slice").agg(
            max_by(value_col, struct(*order_by)).alias("_last")
        ),
        keys,
        _carried=lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")),
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    previous = when(F.row_number().over(local_window) == 1, col("_carried")).otherwise(
        lag(value_col).over(local_window)
    )
    joined_df = join_null_safe(partitioned_df, carryover_df, [*keys, "_slice"], "left")
    return joined_df.select(*df.columns, previous.alias(output_col))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Keep each group's first ``n`` rows by ``order_by``, numbered from 1 in the column ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), every task limits each
    group to ``n`` rows before the shuffle, so large groups need no range partitioning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition id as ``_slice``, materialized because the bounds are sampled."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def _get_cross_partition_groups(
    partition_stats_df: DataFrame, keys: Sequence[str], **carryover_cols: Column
) -> DataFrame:
    spans_partitions = count("*").over(Window.partitionBy(*keys)) > 1
    spanning_df = partition_stats_df.withColumns(
        {**carryover_cols, "_crosses": spans_partitions}
    ).filter("_crosses")
    return broadcast(spanning_df.select(*keys, "_slice", *carryover_cols))

"""Value counts, and the modes and exact percentiles derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``n_rows``."""
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def value_counts_per_column(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows per ``column_name`` and value in one pass over columns of the same type."""
    return value_counts(
        df.unpivot([], list(columns), "column_name", value_col),
        "column_name",
        value_col,
    )


def add_missing_column_rows(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure a summary has a row per ``column_name``, with zero counts if its source was empty."""
    names = explode(lit(list(columns))).alias("column_name")
    names_df = summary_df.sparkSession.range(1, numPartitions=1).select(names)
    count_cols = [name for name, sql_type in summary_df.dtypes if sql_type == "bigint"]
    return names_df.join(summary_df, "column_name", "left").fillna(0, count_cols)


def most_frequent(value_col: str) -> Column:
    """Aggregate value counts to the mode (highest ``n_rows``); ties go to the smallest value."""
    return min_by(value_col, struct(-col("n_rows"), col(value_col)))


def count_rows_where(condition: Column) -> Column:
    """Aggregate value counts to the number of rows that meet ``condition``."""
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the nearest-rank percentile, at ascending rank ``ceil(percent * n / 100)``.

    Expects value counts with ``running`` and ``total`` row counts. This avoids Spark's built-in
    exact percentile, which holds all of a group's values in memory.
    """
    return F.min(when(col("running") * 100 >= col("total") * percent, col(value_col)))

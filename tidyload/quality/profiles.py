"""Column profiling for any table. Each profile takes a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide
from pyspark.sql.types import NumericType, StructField

from tidyload.functions.text import value_pattern
from tidyload.operators.frames import named, stack
from tidyload.operators.frequencies import (
    value_counts_per_column,
    count_rows_where,
    value_counts,
    add_missing_column_rows,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and range.

    Numeric columns populate ``min_value``, ``max_value`` and ``mean_value``; other types are
    compared as strings.
    """
    unpivoted = stack(df, [_build_profile_entry(field) for field in df.schema])
    text = col("text")
    number = col("number")
    n_rows = col("n_rows")
    is_null = text.isNull() & number.isNull()
    by_column = value_counts(unpivoted, "column_name", text, number).groupBy(
        "column_name"
    )
    profile = by_column.agg(
        F.sum(n_rows).alias("n_rows"),
        count_rows_where(is_null).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        try_divide(F.sum(number * n_rows), count_rows_where(~is_null)).alias(
            "mean_value"
        ),
    )
    return add_missing_column_rows(profile, df.columns)


def profile_value_patterns(raw_df: DataFrame) -> DataFrame:
    """Count the value patterns in each string column, with the minimum value as an example."""
    frequencies = value_counts_per_column(raw_df, raw_df.columns, "value")
    by_pattern = frequencies.groupBy(
        "column_name", value_pattern(col("value")).alias("shape")
    )
    return by_pattern.agg(
        F.sum("n_rows").alias("n_rows"), F.min("value").alias("example")
    )


def _build_profile_entry(field: StructField) -> dict[str, Column]:
    value, null = named(field.name), lit(None)
    text, number = (
        (null, value) if isinstance(field.dataType, NumericType) else (value, null)
    )
    return {
        "column_name": lit(field.name),
        "text": text.cast("string"),
        "number": number.cast("double"),
    }

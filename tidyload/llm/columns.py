"""Column expressions shared by the operators, and helpers for preserving input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def hash_fraction(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / 2**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` for use in higher-order array functions.

    If the expression were inlined, Spark would re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def stash_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns`` and rename the input columns to avoid name collisions."""
    stashed_names = [f"_given_{index}" for index in range(len(df.columns))]
    return df.select("*", *temp_columns.values()).toDF(*stashed_names, *temp_columns)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo ``stash_columns`` and append ``result_columns``, replacing columns of the same name."""
    original_columns = [
        col(f"_given_{index}").alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in result_columns
    ]
    return stashed_df.select(*original_columns, *result_columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive ``struct``, evaluated once regardless of later filters."""
    stashed_df = stash_columns(df, _struct=struct)
    field_names = stashed_df.schema["_struct"].dataType.names
    return restore_columns(
        stashed_df.select("*", inline(array("_struct"))), df, *field_names
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, independent of partitioning."""
    key_hash = hash_fraction(*keys)
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < oversample_fraction).orderBy(key_hash).limit(max_rows)

"""Compare two DataFrames on all columns using null-safe equality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, lit

from tidyload.functions.hashing import fingerprint, row_hash
from tidyload.operators.lookup import HASH_TABLE_BYTES_PER_ROW, get_broadcast_limit


def compare_presence(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either side with the flags ``in_left`` and ``in_right``.

    A single aggregation both deduplicates and matches the two sides.
    """
    combined_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    return compare_presence_by_side(combined_df)


def compare_presence_by_side(df: DataFrame) -> DataFrame:
    """Like ``compare_presence``, for rows whose side is given by the boolean ``is_left``."""
    grouped = df.groupBy(*df.drop("is_left").columns)
    is_left = col("is_left")
    return grouped.agg(
        bool_or(is_left).alias("in_left"), bool_or(~is_left).alias("in_right")
    )


def get_prefilter_capacity(spark: SparkSession) -> int:
    """Return the maximum number of row hashes that can be broadcast."""
    return get_broadcast_limit(spark) // HASH_TABLE_BYTES_PER_ROW


def prefilter_by_hash(
    df: DataFrame, reference_df: DataFrame, n_reference_rows: int
) -> DataFrame:
    """Drop most rows of ``df`` missing from the materialized ``reference_df``, before any shuffle.

    This is only an optimization for a subsequent exact comparison. It keeps every matching row,
    and is a no-op if ``n_reference_rows`` hashes exceed the broadcast limit.
    """
    if n_reference_rows > get_prefilter_capacity(df.sparkSession):
        return df
    digest = row_hash(*df.columns)
    hashes_df = broadcast(reference_df.select(digest.alias("_hash")))
    return df.join(hashes_df, digest == col("_hash"), "left_semi")


def find_new_rows(
    batch_df: DataFrame, n_batch_rows: int, existing_df: DataFrame
) -> DataFrame:
    """Return the rows of a materialized batch that are not in a much larger, deduplicated table.

    Existing rows are never shuffled in full: those that pass the hash prefilter are shuffled as
    128-bit fingerprints.
    """
    row_fingerprint = fingerprint(*existing_df.columns)
    fingerprints_df = prefilter_by_hash(existing_df, batch_df, n_batch_rows).select(
        row_fingerprint.alias("_seen")
    )
    return batch_df.join(fingerprints_df, row_fingerprint == col("_seen"), "left_anti")

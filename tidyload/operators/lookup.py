"""Skew-tolerant joins between a large DataFrame and a lookup table.

The lookup table is materialized once and its size is estimated. A small table is broadcast to avoid
a shuffle. Otherwise both sides are shuffled and each hot key is salted across enough tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tidyload.functions.hashing import row_hash
from tidyload.operators.frames import all_not_null, named
from tidyload.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tidyload.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.tidyload.hotKeyRowsPerTask"

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_TASK = 200_000

# Per-row overhead of a broadcast hash table, excluding the key and values: up to four 16-byte
# slots, two null bitmasks, the lengths and a pointer.
HASH_TABLE_BYTES_PER_ROW = 96

# Caps the broadcast list of hot keys at 1.6 MB. Any key past the cap has under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_TASK = 100

# A stream cannot be sampled in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 16


class Lookup:
    """A materialized lookup table with one or a few rows per key, plus metrics to plan joins."""

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], **measures: Column
    ) -> None:
        """``measures`` are extra aggregates to compute while the table is materialized."""
        self.keys = list(keys)
        fields = [*lookup_df.select(*keys).schema, *lookup_df.schema]
        row_bytes = sum(
            _estimate_size_bytes(col(field.name), field.dataType) for field in fields
        )
        self.table, self.measures = materialize_with_metrics(
            lookup_df,
            n_bytes=coalesce(F.sum(row_bytes + HASH_TABLE_BYTES_PER_ROW), lit(0)),
            n_null_keys=count_if(~all_not_null(keys)),
            **measures,
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.measures["n_bytes"] <= get_broadcast_limit(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table using null-safe key equality.

        The salt is a hash of the row, so exact duplicates need an id to be spread across tasks.
        """
        if not self.is_broadcast:
            return salted_join(df, self.table, self.keys, how)
        _validate_join(df, self.table, self.keys, how)
        # Spark has a compact hash table for a single integral key, but not for null-safe joins.
        key_types = [field.dataType for field in self.table.select(*self.keys).schema]
        is_single_int_key = len(key_types) == 1 and isinstance(
            key_types[0], IntegralType
        )
        nulls_match = not is_single_int_key or bool(self.measures["n_null_keys"])
        return _join_on(df, broadcast(self.table), self.keys, how, nulls_match)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table; see ``Lookup``."""
    return Lookup(lookup_df, keys).join(df, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup table that is too large to broadcast, salting the hot keys."""
    _validate_join(df, lookup_df, keys, how)
    df, lookup_df = _add_salt(df, lookup_df, list(keys))
    return join_null_safe(df, lookup_df, [*keys, "_salt"], how).drop("_salt")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and hot-key rows (None if no hot keys)."""
    hot_keys_df = _estimate_hot_keys(df, list(keys))
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = broadcast(hot_keys_df)
    is_hot = row_hash(*keys) == col("_key_hash")
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, keeping the left side's key columns."""
    return _join_on(left, right, keys, how, nulls_match=True)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _validate_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup joins by one of {_JOIN_TYPES}, not {how!r}")
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")


def _join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(right_key)) for key, right_key in right_keys.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``df`` row a ``_salt``, and replicate each lookup row per salt of its key."""
    if df.isStreaming:
        join_sides = [
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (df, lookup_df)
        ]
    else:
        hot_keys_df = broadcast(_estimate_hot_keys(df, keys))
        join_sides = [
            side.join(hot_keys_df, row_hash(*keys) == col("_key_hash"), "left")
            .drop("_key_hash")
            .fillna({"_salts": 1})
            for side in (df, lookup_df)
        ]
    # Derive the salt from the row's content so a retried task sends it to the same partition.
    hashable_cols = [
        named(name) for name, sql_type in df.dtypes if "map<" not in sql_type
    ]
    row_salt = pmod(xxhash64(*hashable_cols), col("_salts"))
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_salts") - 1))
    df, lookup_df = join_sides
    return (
        df.withColumn("_salt", row_salt).drop("_salts"),
        lookup_df.withColumn("_salt", all_salts).drop("_salts"),
    )


def _estimate_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate which keys need multiple tasks. Sampling affects partitioning, never results."""
    setting = df.sparkSession.conf.get(
        ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)
    )
    rows_per_task = int(setting)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    return materialize(
        df.select(row_hash(*keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / (fraction * rows_per_task)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte slot plus variable-length data."""
    zero = lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        variable_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        variable_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        variable_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
    elif isinstance(data_type, MapType):
        raise TypeError("a lookup table cannot hold map columns")
    else:
        variable_bytes = zero
    return coalesce(variable_bytes, zero) + 8

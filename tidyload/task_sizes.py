"""Limit task size so that larger tables are processed by more tasks.

A task that aggregates or sorts holds its rows uncompressed, and sales are then about ten times
their Parquet size. Spark's default 128 MB split would let a single task grow to a gigabyte.
"""

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tidyload.session import session_settings

TASK_BYTES_SETTING = "spark.tidyload.taskBytes"

_DEFAULT_TASK_BYTES = "16m"

# Approximate size of a sales row in a compressed shuffle file.
_SHUFFLED_BYTES_PER_ROW = 64

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_in_small_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with splits capped at the task size, without changing the session's settings.

    Row groups are never split, so an oversized row group is still read by a single task.
    """
    # Spark has no per-read split size; a scan uses the settings of the session that created it.
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        _MAX_PARTITION_BYTES_SETTING,
        _cap_at_task_bytes(spark, _MAX_PARTITION_BYTES_SETTING),
    )
    df = DataFrame(cloned_session.read().parquet(path), spark)
    # A union runs in the session of its first input, which is empty here and is optimized away.
    return spark.read.schema(df.schema).parquet().limit(0).union(df)


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scans and shuffles for the largest of ``inputs``.

    The inputs should be materialized. Session settings that already give smaller tasks are kept.
    """
    spark = inputs[0].sparkSession
    n_bytes = max(df.count() for df in inputs) * _SHUFFLED_BYTES_PER_ROW
    n_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        math.ceil(n_bytes / _get_task_bytes(spark)),
    )
    size_settings = {
        name: _cap_at_task_bytes(spark, name)
        for name in (_MAX_PARTITION_BYTES_SETTING, _ADVISORY_PARTITION_SIZE_SETTING)
    }
    return session_settings(
        spark, {**size_settings, _SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}
    )


def _cap_at_task_bytes(spark: SparkSession, setting: str) -> str:
    return str(min(_parse_bytes(spark.conf.get(setting)), _get_task_bytes(spark)))


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES))


def _parse_bytes(size: str) -> int:
    match = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size such as 16m")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])

"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss, and allows column pruning downstream. Each
application creates its own subdirectory, which is deleted when its JVM exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidyload.sources.filesystem import TemporaryFolder

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_transient_folder_var: ContextVar[str | None] = ContextVar(
    "transient_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid for the application's lifetime."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table and return a DataFrame that reads from it."""
    return _write_scratch_table(df, _get_current_folder(df.sparkSession))


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a scratch table."""
    return df if df in _table_folders else materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect the named aggregate ``metrics`` during the write."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *aggregates)), observation.get


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    result_folder = _get_current_folder(spark)
    with transient_tables(spark):
        return _write_scratch_table(compute(), result_folder)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for tables materialized in this context, and delete it on exit."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "transient")
    token = _transient_folder_var.set(folder.path)
    try:
        yield folder.path
    finally:
        _transient_folder_var.reset(token)
        folder.remove()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _write_scratch_table(df: DataFrame, parent: str) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, parent, "table")
    df.write.mode("append").parquet(folder.path)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def _get_current_folder(spark: SparkSession) -> str:
    return _transient_folder_var.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (shared_folder, spark.sparkContext.applicationId)
    if cache_key not in _application_folders:
        folder = TemporaryFolder(spark, shared_folder, "tidyload")
        folder.remove_on_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return "file:" + tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")

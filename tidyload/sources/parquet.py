"""Parquet sources and load targets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidyload.sources import filesystem
from tidyload.task_sizes import read_in_small_splits

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, small_splits: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    Use ``small_splits`` when tasks hold all their input rows in memory, as in deduplication.
    """
    path = f"{data_dir}/{name}.parquet"
    return (
        read_in_small_splits(spark, path) if small_splits else spark.read.parquet(path)
    )


@dataclass(frozen=True)
class ParquetTarget:
    """An unpartitioned Parquet folder that each load overwrites."""

    path: str

    def replace(self, df: DataFrame) -> None:
        """Overwrite the target with ``df``, preserving the existing data if staging fails.

        Data is staged in a sibling folder, and the target changes only when the files are moved in.
        """
        spark = df.sparkSession
        parent = filesystem.qualify_path(spark, self.path).rpartition("/")[0]
        staging = filesystem.TemporaryFolder(spark, parent, "_staged")
        try:
            df.write.mode("append").parquet(staging.path)
            empty_df = spark.read.schema(df.schema).parquet()
            empty_df.write.mode("overwrite").options(
                **_NO_SUCCESS_MARKER_OPTIONS
            ).parquet(self.path)
            # Reverse order moves the data files before the _SUCCESS marker.
            for name in sorted(
                filesystem.list_names(spark, staging.path), reverse=True
            ):
                filesystem.move(spark, f"{staging.path}/{name}", f"{self.path}/{name}")
        finally:
            staging.remove()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the loaded rows."""
        return spark.read.parquet(self.path)

    def head(self, spark: SparkSession, n: int) -> DataFrame:
        """Return up to ``n`` loaded rows, in no particular order."""
        return self.read(spark).limit(n)

    def row_count(self, spark: SparkSession) -> DataFrame:
        """Return one row with ``n_rows``, the number of loaded rows."""
        return self.read(spark).agg(count("*").alias("n_rows"))

    def __str__(self) -> str:
        return self.path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite a partitioned table, or only the partitions in ``df``, and return the full table.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
        .mode("overwrite")
    )
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def truncate_partitions(
    table: DataFrame, path: str, partition_col: str, values: Sequence[str]
) -> None:
    """Truncate the partitions of ``table`` at ``path`` whose ``partition_col`` is in ``values``."""
    spark = table.sparkSession
    empty_df = spark.read.schema(table.drop(partition_col).schema).parquet()
    for partition_path in (f"{path}/{partition_col}={value}" for value in values):
        if filesystem.exists(spark, partition_path):
            empty_df.write.mode("overwrite").parquet(partition_path)

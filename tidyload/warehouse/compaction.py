"""Small-file compaction for date-partitioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, ceil, col, count, lit, pmod

from tidyload.functions.hashing import row_hash
from tidyload.incremental.dated_batch import date_partition_filter
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.sources import filesystem

_STAGING_LABEL = "_compacting"


class DatePartitionedTable:
    """A Parquet table partitioned by ``date``. Concurrent writers are not supported.

    A partition needs compaction if it has more than ``ceil(n_rows / rows_per_file)`` files, or any
    file with more than ``2 * rows_per_file`` rows. ``schema`` is a DDL string.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rows_per_file: int = 500_000
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._rows_per_file = rows_per_file

    def append_deliveries(self, df: DataFrame, delivery_col: str) -> None:
        """Append ``df``, writing each day in ``delivery_col`` to separate files."""
        days = df.select(col(delivery_col).cast("string")).distinct().collect()
        day_array = lit([day for (day,) in days]).cast("array<date>")
        tasks_per_day = (
            self._spark.sparkContext.defaultParallelism // (len(days) + 1) + 1
        )
        salt = pmod(row_hash(*df.columns), lit(tasks_per_day))
        partition_id = (
            array_position(day_array, col(delivery_col)) * tasks_per_day + salt
        ).cast("int")
        repartitioned = df.repartitionById(
            (len(days) + 1) * tasks_per_day, partition_id
        )
        repartitioned.write.mode("append").partitionBy("date").parquet(self._path)

    def read(self) -> DataFrame:
        """Read the table, adding each row's file path as ``data_file``."""
        return self._scan(self._path).withColumn(
            "data_file", col("_metadata.file_path")
        )

    def compact(self) -> None:
        """Rewrite only the partitions that need compaction.

        Spark deletes an old partition just before moving the new one into place, so the rows are
        backed up first. If interrupted, rerun before the next append to restore lost partitions.
        """
        self._restore_lost_partitions()
        plan = Lookup(self._partitions_out_of_shape(), ["date"])
        days = [
            day for (day,) in plan.table.select(col("date").cast("string")).collect()
        ]
        if not days:
            return
        backup = filesystem.TemporaryFolder(self._spark, self._path, _STAGING_LABEL)
        self._scan(self._path).filter(date_partition_filter(days)).write.parquet(
            f"{backup.path}/rows"
        )
        filesystem.make_folder(self._spark, f"{backup.path}/complete")
        df = self._scan(f"{backup.path}/rows")
        file_number = pmod(row_hash(*df.columns), col("n_files"))
        repartitioned = (
            plan.join(df, "inner").repartition("date", file_number).drop("n_files")
        )
        self._replace_partitions(repartitioned)
        backup.remove()

    def _partitions_out_of_shape(self) -> DataFrame:
        n_files = ceil(F.sum("n_rows") / self._rows_per_file)
        is_compact = (count("*") <= n_files) & (
            F.max("n_rows") <= 2 * self._rows_per_file
        )
        partitions = value_counts(self.read(), "date", "data_file").groupBy("date")
        partition_stats = partitions.agg(
            n_files.alias("n_files"), is_compact.alias("is_in_shape")
        )
        return partition_stats.filter(~col("is_in_shape")).drop("is_in_shape")

    def _restore_lost_partitions(self) -> None:
        for marker in filesystem.glob(
            self._spark, f"{self._path}/{_STAGING_LABEL}-*/complete"
        ):
            backup = marker.removesuffix("/complete")
            if not filesystem.exists(self._spark, f"{backup}/restored"):
                existing = self._scan(self._path).select("date").distinct()
                missing = lookup_join(
                    self._scan(f"{backup}/rows"), existing, ["date"], "left_anti"
                )
                self._replace_partitions(missing)
                filesystem.make_folder(self._spark, f"{backup}/restored")

    def _replace_partitions(self, df: DataFrame) -> None:
        writer = df.write.partitionBy("date").option(
            "maxRecordsPerFile", 2 * self._rows_per_file
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def _scan(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(path)

"""Replay a recorded feed through a streaming job to rebuild or verify its output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tidyload.functions.text import replace_line_breaks
from tidyload.operators.batching import batch_number
from tidyload.scratch import new_scratch_path
from tidyload.session import session_settings
from tidyload.sources import filesystem
from tidyload.sources.csv_files import CsvLocation
from tidyload.streaming.upload_files import write_upload_files

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class FileStreamReplay:
    """Stages batches of files in scratch and moves them in turn to a stream's source directory."""

    def __init__(self, spark: SparkSession, n_deliveries: int = 3) -> None:
        base_dir = new_scratch_path(spark, "replay")
        self._spark = spark
        self._n_cores = spark.sparkContext.defaultParallelism
        self._n_deliveries = n_deliveries
        self._waiting = f"{base_dir}/waiting"
        self._watched = f"{base_dir}/watched"
        self._progress = f"{base_dir}/progress"
        filesystem.make_folder(spark, self._watched)

    def stage_rows(self, df: DataFrame, order: str) -> DataFrame:
        """Split ``df`` into deliveries by ``order`` and return the stream that will read them."""
        batched = df.withColumn("delivery", batch_number(df, order, self._n_deliveries))
        batched.write.partitionBy("delivery").parquet(self._waiting)
        reader = self._spark.readStream.schema(df.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._watched)

    def stage_uploads(self, lines: DataFrame) -> CsvLocation:
        """Stage each upload's lines as a CSV file and return the stream's source location.

        Each file is written by a single task, which streams its lines from a sort that can spill.
        """
        batched = lines.withColumn(
            "delivery", batch_number(lines, "upload_id", self._n_deliveries)
        )
        sorted_lines = (
            batched.repartition(self._n_cores, "upload_id")
            .sortWithinPartitions("delivery", "upload_id", "line_no")
            .select(
                "delivery",
                "upload_id",
                replace_line_breaks(col("line_text")).alias("line_text"),
            )
        )
        write_upload_files(sorted_lines, self._waiting)
        return CsvLocation(self._watched, {"recursiveFileLookup": "true"})

    def run(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        """Run the streaming query once per delivery, resuming from its checkpoint each time.

        ``settings`` apply only to this query, which copies the Spark configuration when it starts.
        """
        writer = writer.option("checkpointLocation", self._progress).trigger(
            availableNow=True
        )
        # By default Spark lists the source directory with one task per subdirectory.
        with session_settings(
            self._spark, {_LISTING_PARALLELISM_SETTING: str(self._n_cores)}
        ):
            for delivery in range(self._n_deliveries):
                self._deliver(delivery)
                with session_settings(self._spark, settings or {}):
                    query = writer.start()
                query.awaitTermination()

    def _deliver(self, delivery: int) -> None:
        staged_path = f"{self._waiting}/delivery={delivery}"
        if filesystem.exists(self._spark, staged_path):
            filesystem.move(self._spark, staged_path, f"{self._watched}/{delivery}")

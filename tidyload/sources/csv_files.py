"""Raw CSV files with a header row, one record per line, and embedded quotes escaped as ``""``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tidyload.functions.text import replace_line_breaks
from tidyload.operators.frames import named

# Records never span lines, so Spark can split a large file across tasks.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # The default, NUL, gets dropped from quoted values. A line feed never occurs within a record.
    "charToEscapeQuoteEscaping": "\n",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(2**20),
}


@dataclass(frozen=True)
class CsvLocation:
    """A CSV file, folder or glob, with the Hadoop options needed to access it."""

    uri: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Read the files as string ``columns``, matched by position regardless of the header.

        Short lines are padded with nulls, extra fields and blank lines are dropped, and empty
        fields are null. Spark's reader also treats a line of control characters as blank, and
        keeps an opening quote at the end of a line. A missing path raises immediately, and a line
        with more fields than the ``maxColumns`` option (over a million) fails the job.
        """
        return (
            spark.read.schema(_build_string_schema(columns))
            .options(**self._options)
            .csv(self.uri)
        )

    def watch_lines(self, spark: SparkSession) -> DataFrame:
        """Stream each new file once, split on line feeds into ``line_text`` rows.

        Each row also includes the source path (``file``), the file size (``file_bytes``) and the
        offset of its input split (``block_start``).
        """
        return (
            spark.readStream.options(**self.options, lineSep="\n")
            .text(self.uri)
            .select(
                col("value").alias("line_text"),
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_size").alias("file_bytes"),
                col("_metadata.file_block_start").alias("block_start"),
            )
        )

    def land(self, raw_df: DataFrame, header: Sequence[str] | None = None) -> None:
        """Overwrite the folder with ``raw_df``, written in parallel with a header in every file.

        Values are not cleaned, except that embedded line breaks are replaced with spaces.
        """
        single_line_df = raw_df.select(
            *[replace_line_breaks(named(name)) for name in raw_df.columns]
        )
        writer = single_line_df.toDF(*(header or raw_df.columns)).write
        writer.mode("overwrite").options(**self._options).csv(self.uri)

    @property
    def _options(self) -> dict[str, str]:
        return {**_CSV_OPTIONS, **self.options}


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])

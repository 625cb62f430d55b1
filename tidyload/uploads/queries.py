"""Entry points for the CSV upload jobs, reading tables from a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidyload.operators.lookup import lookup_join
from tidyload.plans.feeds import SALES_SPEC, SALES_HEADER
from tidyload.scratch import new_scratch_path
from tidyload.sources.parquet import ParquetTarget, read_table
from tidyload.uploads import audits, landing


def upload_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's bad header and blank, short or long lines that the reader tolerates."""
    return audits.audit_structure(
        *_read_uploads_and_lines(spark, data_dir), SALES_HEADER
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that can be skipped because they duplicate an earlier upload under any key."""
    return audits.find_duplicate_uploads(*_read_uploads_and_lines(spark, data_dir))


def upload_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows each re-upload adds and removes, to detect corrections or truncation."""
    return audits.diff_versions(*_read_uploads_and_lines(spark, data_dir), SALES_SPEC)


def _read_uploads_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("uploads", "upload_lines")]

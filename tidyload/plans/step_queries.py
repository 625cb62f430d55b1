"""Run each step of the full load in isolation on the whole export to inspect its effect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyload.functions import dates, money, text
from tidyload.operators import frames
from tidyload.operators.cleaner import Rule, repair, repair_and_require_keys
from tidyload.plans.feeds import (
    AMOUNTS,
    SALES_SPEC,
    SALES_HEADER,
    TEXT_COLUMNS,
    clean_export,
    daily_feed,
    raw_export,
)
from tidyload.plans.full_load import load_rows
from tidyload.scratch import new_scratch_path
from tidyload.settings import Settings
from tidyload.sources import filesystem
from tidyload.sources.csv_files import CsvLocation
from tidyload.sources.database import DatabaseTarget
from tidyload.sources.embedded_database import database_or_stand_in
from tidyload.sources.parquet import ParquetTarget


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the export's four text columns."""
    return _apply_rule(spark, data_dir, text.trim_text, TEXT_COLUMNS)


def strip_junk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ASCII letters, digits and inner spaces in the export's locations."""
    return _apply_rule(spark, data_dir, text.strip_junk, ["store_location"])


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in the export's locations to a single space."""
    return _apply_rule(spark, data_dir, text.collapse_spaces, ["store_location"])


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the digits of the export's product ids."""
    return _apply_rule(spark, data_dir, text.digits_only, ["product_id"])


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty strings to nulls in the export's four text columns."""
    return _apply_rule(spark, data_dir, text.empty_to_null, TEXT_COLUMNS)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's four amount columns as numbers."""
    return _apply_rule(spark, data_dir, money.parse_money, AMOUNTS)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's ``sale_date`` column as dates."""
    return _apply_rule(spark, data_dir, dates.parse_date, ["sale_date"])


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the export's column names to lower snake case, leaving the values unchanged."""
    return frames.normalize_names(raw_export(spark, data_dir), {"sale_date": "date"})


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the export and drop rows with a null store or product id, keeping duplicates."""
    return repair_and_require_keys(raw_export(spark, data_dir), SALES_SPEC)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and deduplicate the export, keeping rows with null keys."""
    return frames.dedupe_rows(repair(raw_export(spark, data_dir), SALES_SPEC))


def ordered_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine feed columns, in order, from the daily feed's ingestion log."""
    return frames.project(daily_feed(spark, data_dir), SALES_SPEC.raw_names)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily feed's nine feed columns as CSV files with headers, and read them back."""
    landing = CsvLocation(new_scratch_path(spark, "landing"))
    landing.land(ordered_projection(spark, data_dir), SALES_HEADER)
    return landing.read(spark, SALES_SPEC.raw_names)


def source_uri_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to the configured landing path, and scan the resolved source URI."""
    uri = filesystem.qualify_path(spark, new_scratch_path(spark, "landing"))
    settings = Settings({"LOCAL_INPUT_PATH": uri})
    settings.landing().land(raw_export(spark, data_dir), SALES_HEADER)
    return settings.source().read(spark, SALES_SPEC.raw_names)


def parquet_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet target with the cleaned rows, skipping landing, and read it back."""
    target = ParquetTarget(new_scratch_path(spark, "sales"))
    target.replace(clean_export(spark, data_dir))
    return target.read(spark)


def jdbc_full_load(
    spark: SparkSession, data_dir: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite a database table with the cleaned daily feed, and read it back."""
    return _load_table(daily_feed(spark, data_dir), settings).read(spark)


def jdbc_read_back(
    spark: SparkSession, data_dir: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the export into the database, and read it back over parallel JDBC connections."""
    return _load_table(raw_export(spark, data_dir), settings).read(spark)


def target_row_count(
    spark: SparkSession, data_dir: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a database table, and push the row count down to the database."""
    return _load_table(raw_export(spark, data_dir), settings).row_count(spark)


def _apply_rule(
    spark: SparkSession, data_dir: str, rule: Rule, columns: Sequence[str]
) -> DataFrame:
    return raw_export(spark, data_dir).withColumns(
        {name: rule(col(name)) for name in columns}
    )


def _load_table(raw: DataFrame, settings: Mapping[str, str] | None) -> DatabaseTarget:
    target = database_or_stand_in(raw.sparkSession, settings)
    load_rows(raw, SALES_SPEC, target)
    return target

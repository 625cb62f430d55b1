"""Entry points for the warehouse jobs. Each writes its tables to scratch and reads them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tidyload.operators.cleaner import clean
from tidyload.plans.feeds import (
    SALES_SPEC,
    SALES_SCHEMA,
    clean_export,
    clean_export_and_feed,
    daily_feed,
    raw_export,
)
from tidyload.scratch import materialize, new_scratch_path, transient_tables
from tidyload.sources.parquet import ParquetTarget
from tidyload.warehouse.compaction import DatePartitionedTable
from tidyload.warehouse.curation import load_curated
from tidyload.warehouse.star_schema import StarSchema


def curated_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export with value recovery, standardized spellings, imputation and deduplication."""
    target = ParquetTarget(new_scratch_path(spark, "curated"))
    counts = load_curated(raw_export(spark, data_dir), target)
    print("Rows: " + ", ".join(f"{stage} {n_rows}" for stage, n_rows in counts.items()))
    return target.read(spark)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from the export, then reload with the feed, preserving surrogate keys."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    star.load(clean_export(spark, data_dir))
    star.load(clean_export_and_feed(spark, data_dir))
    return star.read().select("store_key", "product_key", *SALES_SPEC.names)


def compact_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's delivery to a date-partitioned table, then compact its small files."""
    table = DatePartitionedTable(
        spark, new_scratch_path(spark, "by-date"), f"{SALES_SCHEMA}, arrival_day date"
    )
    arrivals = daily_feed(spark, data_dir).withColumn(
        "arrival_day", to_date("arrived_at")
    )
    with transient_tables(spark):
        sales = materialize(clean(arrivals, SALES_SPEC, within=["arrival_day"]))
        table.append_deliveries(sales, "arrival_day")
        table.compact()
    return table.read().select(*SALES_SPEC.names, "arrival_day", "data_file")

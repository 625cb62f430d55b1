"""Streaming jobs. Each returns a writer that still needs a checkpoint location and a trigger.

No job sets a watermark, because sales arrive weeks late and must not be dropped. Long-lived state
is kept in the sink tables instead of the state store. Writes to those tables are idempotent per
batch, so Spark can safely replay a batch after a failure.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tidyload.incremental.sales_tables import SalesSummary, SalesTable
from tidyload.operators.audit import clean_rows_of, row_counts_of, tally_rows
from tidyload.operators.cleaner import clean, repair
from tidyload.operators.frames import all_not_null
from tidyload.operators.lookup import lookup_join
from tidyload.operators.timelines import aggregate_activity_spans, merge_spans
from tidyload.plans.feeds import (
    AMOUNTS,
    LATE_AFTER_DAYS,
    RAW_SCHEMA,
    SALES_SPEC,
    SALES_SCHEMA,
    get_first_arrivals,
)
from tidyload.scratch import materialize, materialize_with_metrics, transient_tables
from tidyload.sources.batch_tables import AppendTable, UpsertTable
from tidyload.sources.csv_files import CsvLocation
from tidyload.uploads.reading import read_watched_lines

DELIVERY_SESSION_GAP = timedelta(minutes=30)
QUARANTINE_ROUTES = ("keyless", "unknown_store", "bad_date")

# Spark keeps one state store per shuffle partition, regardless of state size.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# With the default 4 MB open cost per file, Spark packs only a few small files into each task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def load_new_sales(arrivals: DataFrame, table: SalesTable) -> DataStreamWriter:
    """Append each distinct clean sale to ``table`` exactly once."""
    return _for_each_batch(
        arrivals, lambda df, batch_name: table.merge(batch_name, get_first_arrivals(df))
    )


def summarize_sales(arrivals: DataFrame, summary: SalesSummary) -> DataStreamWriter:
    """Update ``summary`` incrementally, applying late sales and ignoring redeliveries."""
    return _for_each_batch(
        arrivals, lambda df, batch_name: summary.add(batch_name, clean(df, SALES_SPEC))
    )


def route_arrivals(
    arrivals: DataFrame, stores: DataFrame, path: str
) -> DataStreamWriter:
    """Write each repaired row under ``path/route=...``, with ``raw`` values if it is quarantined.

    The route is the first match among ``keyless``, ``unknown_store``, ``bad_date`` (missing or in
    the future), ``late`` and ``accepted``. The clean ``stores`` are read once, at startup.
    """
    known_stores = stores.select("store_id", lit(True).alias("is_known")).distinct()
    raw_struct = struct(*SALES_SPEC.raw_names).alias("raw")
    repaired = repair(
        arrivals, SALES_SPEC, keep=["arrival_id", "arrived_at", raw_struct]
    )
    delay = datediff(col("arrived_at").cast("date"), "date")
    route = (
        when(~all_not_null(SALES_SPEC.keys), "keyless")
        .when(isnull("is_known"), "unknown_store")
        .when(delay.isNull() | (delay < 0), "bad_date")
        .when(delay > LATE_AFTER_DAYS, "late")
        .otherwise("accepted")
    )
    routed = (
        lookup_join(repaired, known_stores, ["store_id"])
        .withColumn("route", route)
        .withColumn("raw", when(col("route").isin(*QUARANTINE_ROUTES), col("raw")))
        .drop("is_known")
    )
    return (
        routed.writeStream.format("parquet").partitionBy("route").option("path", path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by ``route_arrivals`` across all routes."""
    schema = (
        f"arrival_id bigint, arrived_at timestamp_ntz, {SALES_SCHEMA}, "
        f"raw struct<{RAW_SCHEMA}>, route string"
    )
    return spark.read.schema(schema).parquet(path)


def open_hourly_quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table maintained by ``monitor_quality``."""
    counts_ddl = "raw_rows bigint, keyless_rows bigint, undated_rows bigint, unpriced_rows bigint"
    return UpsertTable(
        spark, path, f"window_start timestamp_ntz, {counts_ddl}", ["window_start"]
    )


def monitor_quality(arrivals: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Count rows and data quality issues in one-hour tumbling windows of arrival time.

    The state is one row per hour, so the stream is best started with ``SMALL_STATE_SETTINGS``.
    """
    hourly_counts = (
        repair(arrivals, SALES_SPEC, keep=["arrived_at"])
        .groupBy(window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(~all_not_null(SALES_SPEC.keys)).alias("keyless_rows"),
            count_if(isnull("date")).alias("undated_rows"),
            count_if(~all_not_null(AMOUNTS)).alias("unpriced_rows"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in table.batches():
            # Force evaluation of a replayed batch: Spark only commits state for computed batches.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_name, batch_df)

    return _for_each_batch(hourly_counts, upsert_hourly_counts).outputMode("update")


def open_session_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table maintained by ``sessionize_deliveries``."""
    schema = (
        "store_id string, first_at timestamp_ntz, last_at timestamp_ntz, n_rows bigint"
    )
    return UpsertTable(spark, path, schema, ["store_id", "first_at"])


def sessionize_deliveries(
    arrivals: DataFrame, table: UpsertTable, gap: timedelta = DELIVERY_SESSION_GAP
) -> DataStreamWriter:
    """Group each store's arrivals into sessions separated by inactivity longer than ``gap``.

    An out-of-order row may extend an existing session or merge two of them.
    """

    def update_sessions(batch_df: DataFrame, batch_name: str) -> None:
        lookback_start = F.min("first_at") - lit(gap)
        spans, metrics = materialize_with_metrics(
            aggregate_activity_spans(batch_df, "store_id", "arrived_at", gap),
            reach=lookback_start.cast("string"),
        )
        affected_sessions = (
            table.read_from("last_at", lit(metrics["reach"]).cast("timestamp_ntz"))
            .join(
                spans.groupBy("store_id").agg(lookback_start.alias("reach")), "store_id"
            )
            .filter(col("last_at") >= col("reach"))
            .drop("reach")
        )
        merged_sessions = merge_spans(
            affected_sessions.unionByName(spans), "store_id", gap
        )
        table.upsert(batch_name, merged_sessions, delete=affected_sessions)

    events = (
        repair(arrivals, SALES_SPEC, keep=["arrived_at"])
        .select("store_id", "arrived_at")
        .dropna()
    )
    return _for_each_batch(events, update_sessions)


def open_upload_tables(
    spark: SparkSession, path: str
) -> tuple[AppendTable, AppendTable]:
    """Open the sales and audit tables that ``ingest_uploads`` appends to."""
    counts_ddl = "raw_rows bigint, clean_rows bigint, removed_rows bigint"
    return (
        AppendTable(spark, f"{path}/sales", f"upload_id bigint, {SALES_SCHEMA}"),
        AppendTable(spark, f"{path}/audit", f"upload_id bigint, {counts_ddl}"),
    )


def ingest_uploads(
    spark: SparkSession, landing: CsvLocation, sales: AppendTable, audit: AppendTable
) -> DataStreamWriter:
    """Clean each new CSV file once, and append its sales and one audit row of counts.

    The upload id is parsed from ``upload_id=<number>`` in the file path. For many small files, keep
    ``SMALL_FILE_SETTINGS`` set on the session while the stream runs.
    """

    def ingest_batch(lines: DataFrame, batch_name: str) -> None:
        raw_df = read_watched_lines(lines, SALES_SPEC.raw_names, keep=["upload_id"])
        counted_rows = materialize(tally_rows(raw_df, SALES_SPEC, within=["upload_id"]))
        sales.append(batch_name, clean_rows_of(counted_rows, SALES_SPEC))
        audit.append(
            batch_name, row_counts_of(counted_rows, SALES_SPEC, within=["upload_id"])
        )

    upload_id = regexp_extract("file", r"upload_id=(-?\d+)", 1).cast("bigint")
    line_stream = landing.watch_lines(spark).withColumn("upload_id", upload_id)
    return _for_each_batch(line_stream, ingest_batch)


def _for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to name each micro-batch and clean up its intermediate tables.

    The name includes the checkpoint's query id, so it only repeats when the same batch is replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with transient_tables(spark):
            handler(batch_df, f"stream-{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)

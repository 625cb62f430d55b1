"""Entry points for the streaming jobs, reading tables from a data directory.

Each job replays a recorded feed in three batches, restarting the stream between batches, and
returns the final contents of its sink.
"""

from pyspark.sql import DataFrame, SparkSession

from tidyload.incremental.sales_tables import SalesTable, open_store_day_summary
from tidyload.plans.feeds import SALES_SPEC, daily_feed
from tidyload.plans.queries import clean_store_directory
from tidyload.scratch import new_scratch_path
from tidyload.sources.parquet import read_table
from tidyload.streaming import jobs
from tidyload.streaming.replay import FileStreamReplay


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the daily feed as a stream, deduplicating resent sales."""
    replay, arrivals = _replay_daily_feed(spark, data_dir)
    table = SalesTable(spark, new_scratch_path(spark, "sales"))
    replay.run(jobs.load_new_sales(arrivals, table))
    return table.read().select(*SALES_SPEC.names)


def stream_store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the daily feed into sales and revenue per store and sale date."""
    replay, arrivals = _replay_daily_feed(spark, data_dir)
    summary = open_store_day_summary(spark, new_scratch_path(spark, "store-day-totals"))
    replay.run(jobs.summarize_sales(arrivals, summary))
    return summary.read()


def stream_route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows as accepted, late or quarantined, and return each row's route."""
    replay, arrivals = _replay_daily_feed(spark, data_dir)
    path = new_scratch_path(spark, "routed")
    replay.run(
        jobs.route_arrivals(arrivals, clean_store_directory(spark, data_dir), path)
    )
    routed = jobs.read_routed(spark, path)
    return routed.select("arrival_id", "store_id", "product_id", "date", "route")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with missing keys, date or amounts per hourly window."""
    replay, arrivals = _replay_daily_feed(spark, data_dir)
    table = jobs.open_hourly_quality_table(
        spark, new_scratch_path(spark, "hourly-quality")
    )
    replay.run(jobs.monitor_quality(arrivals, table), jobs.SMALL_STATE_SETTINGS)
    return table.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's arrivals, ending a session after a gap of more than 30 minutes."""
    replay, arrivals = _replay_daily_feed(spark, data_dir)
    table = jobs.open_session_table(spark, new_scratch_path(spark, "delivery-sessions"))
    replay.run(jobs.sessionize_deliveries(arrivals, table))
    return table.read()


def _replay_daily_feed(
    spark: SparkSession, data_dir: str
) -> tuple[FileStreamReplay, DataFrame]:
    """Stage the daily feed in ingestion order, which may differ from arrival time order."""
    replay = FileStreamReplay(spark)
    return replay, replay.stage_rows(daily_feed(spark, data_dir), order="arrival_id")

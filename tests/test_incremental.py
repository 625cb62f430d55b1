"""Test persisted tables and streaming jobs under replays, crashes and restarts on synthetic data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows
from tidyload import scratch
from tidyload.incremental.prices import UPDATE_SCHEMA, PriceList
from tidyload.incremental.sales_tables import SalesTable, backfill_dates
from tidyload.plans.feeds import ARRIVAL_SCHEMA, SALES_SCHEMA
from tidyload.plans.guarded_loads import publish_passing_deliveries
from tidyload.sources.parquet import write_partitioned
from tidyload.streaming import jobs

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
FRIDAY = date(2024, 3, 1)
NOON = datetime(2024, 2, 27, 12)


def make_sale(product, day):
    return ("AB1", None, "Toys", product, 5.0, 3.0, 0.0, 5.0, day)


def make_arrival(arrival_id, minutes=0, store="AB1", product="7", day="2024-02-26"):
    arrived_at = NOON + timedelta(minutes=minutes)
    return (
        arrival_id,
        arrived_at,
        store,
        "Elm(",
        "Toys",
        product,
        "$5",
        "$3",
        "$0",
        "$5",
        day,
    )


class FileStreamHarness:
    """Write files to a streaming source directory and run a job on each, reusing one checkpoint."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        (base_dir / "inbox").mkdir(parents=True)
        self.stream = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(
            str(base_dir / "inbox")
        )

    def deliver(self, writer, *rows):
        if rows:
            df = self._spark.createDataFrame(rows, ARRIVAL_SCHEMA)
            df.coalesce(1).write.mode("append").parquet(str(self._folder / "inbox"))
        writer = writer.option("checkpointLocation", str(self._folder / "progress"))
        writer.trigger(availableNow=True).start().awaitTermination()


def test_reopened_sales_table_resumes_and_deduplicates_replays(spark, tmp_path):
    def merge_and_read_batch(batch_id, *rows):
        table = SalesTable(spark, str(tmp_path))
        table.merge(batch_id, spark.createDataFrame(rows, SALES_SCHEMA))
        return table.read([batch_id]).drop("loaded_on")

    first_batch = [
        make_sale("1", MONDAY),
        make_sale("1", None),
        make_sale("1", date(1582, 10, 10)),
    ]
    merge_and_read_batch("first", *first_batch)
    second_batch = [*first_batch, make_sale("1", FRIDAY)]
    assert_same_rows(
        merge_and_read_batch("second", *second_batch), [make_sale("1", FRIDAY)]
    )
    assert_same_rows(
        merge_and_read_batch("second", *second_batch), [make_sale("1", FRIDAY)]
    )
    assert merge_and_read_batch("second-again", *second_batch).isEmpty()
    assert SalesTable(spark, str(tmp_path)).read().count() == 4


def test_sales_table_auto_compacts_and_still_deduplicates(spark, tmp_path):
    table = SalesTable(spark, str(tmp_path))
    sales = [make_sale("0", None)]
    for n in range(9):
        sales.append(make_sale(str(n), [MONDAY, FRIDAY][n % 2]))
        table.merge(f"day{n}", spark.createDataFrame(sales, SALES_SCHEMA).coalesce(1))
    assert_same_rows(table.read().drop("loaded_on"), sales)
    assert len(table.read().inputFiles()) == 4


def test_stream_merges_into_table_written_by_batch_load_or_another_stream(
    spark, tmp_path
):
    table = SalesTable(spark, str(tmp_path / "sales"))
    table.merge("0", spark.createDataFrame([make_sale("1", MONDAY)], SALES_SCHEMA))
    for checkpoint, products in {"old": "23", "new": "34"}.items():
        harness = FileStreamHarness(spark, tmp_path / checkpoint)
        rows = [make_arrival(int(product), product=product) for product in products]
        harness.deliver(jobs.load_new_sales(harness.stream, table), *rows)
    assert sorted(row.product_id for row in table.read().collect()) == list("1234")


def test_backfill_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def get_files_by_partition():
        return {file.parent.name: file.name for file in tmp_path.glob("*/*.parquet")}

    existing_rows = [
        make_sale("1", MONDAY),
        make_sale("1", TUESDAY),
        make_sale("1", None),
    ]
    write_partitioned(
        spark.createDataFrame(existing_rows, SALES_SCHEMA), str(tmp_path), ["date"]
    )
    late_rows = [make_sale("1", MONDAY), make_sale("2", None), make_sale("2", FRIDAY)]
    late_df = spark.createDataFrame(late_rows, SALES_SCHEMA)
    files_before = get_files_by_partition()
    assert_same_rows(
        backfill_dates(late_df, str(tmp_path)),
        [
            (MONDAY, 1, 1, False),
            (TUESDAY, 1, 1, False),
            (None, 1, 2, True),
            (FRIDAY, 0, 1, True),
        ],
    )
    files_after = get_files_by_partition()
    unchanged = {
        partition
        for partition, name in files_before.items()
        if files_after[partition] == name
    }
    assert unchanged == {f"date={MONDAY}", f"date={TUESDAY}"}

    assert backfill_dates(late_df, str(tmp_path)).filter("rewritten").isEmpty()
    assert get_files_by_partition() == files_after


def test_late_stale_update_does_not_restore_withdrawn_product(spark, tmp_path):
    prices = PriceList(spark, str(tmp_path))

    def apply_update(update_id, valid_from, mrp, withdrawn=False):
        update = (update_id, NOON, "7", "Toys", mrp, 3.0, valid_from, withdrawn)
        prices.apply(
            f"update{update_id}", spark.createDataFrame([update], UPDATE_SCHEMA)
        )
        return [row.mrp for row in prices.read().collect()]

    assert apply_update(1, MONDAY, 5.0) == [5.0]
    assert apply_update(2, TUESDAY, 5.0, withdrawn=True) == []
    assert apply_update(3, MONDAY, 6.0) == []
    assert apply_update(4, FRIDAY, None) == [None]


def test_quality_gate_allows_five_percent_invalid_and_quarantines_raw_failed_deliveries(
    spark, tmp_path
):
    passing_rows = [make_arrival(n, product=str(n)) for n in range(19)] + [
        make_arrival(19, store=" ")
    ]
    failing_rows = [make_arrival(20 + n, minutes=1440) for n in range(18)] + [
        make_arrival(40, 1440, day="soon")
    ]
    published_path = str(tmp_path / "published")
    quarantine_path = str(tmp_path / "held_back")
    for rows in (passing_rows, failing_rows):
        delivery_df = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
        publish_passing_deliveries(delivery_df, published_path, quarantine_path)
    assert_same_rows(
        spark.read.parquet(published_path).groupBy("arrival_day").count(),
        [(TUESDAY, 19)],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).drop("arrival_day"), failing_rows
    )


def test_reprocessed_day_appears_in_only_one_output(spark, tmp_path):
    valid = make_arrival(1)
    invalid = make_arrival(2, store=" ")
    next_day = make_arrival(3, minutes=1440)
    output_paths = str(tmp_path / "published"), str(tmp_path / "held_back")
    for rows, expected_counts in [
        ([valid, next_day], [2, 0]),
        ([valid, invalid], [1, 2]),
        ([valid], [2, 0]),
    ]:
        results_df = publish_passing_deliveries(
            spark.createDataFrame(rows, ARRIVAL_SCHEMA), *output_paths
        )
        assert all(day.published_rows == day.passed for day in results_df.collect())
        assert [
            spark.read.schema("x int").parquet(path).count() for path in output_paths
        ] == expected_counts


def test_out_of_order_row_merges_two_existing_sessions(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    sessions = jobs.open_session_table(spark, str(tmp_path / "sessions"))
    writer = jobs.sessionize_deliveries(harness.stream, sessions)
    harness.deliver(writer, make_arrival(1, minutes=0), make_arrival(2, minutes=60))
    assert sessions.read().count() == 2
    harness.deliver(writer, make_arrival(3, minutes=30, store=" AB1 "))
    assert_same_rows(sessions.read(), [("AB1", NOON, NOON + timedelta(hours=1), 3)])


def test_only_quarantined_routes_keep_raw_values(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path)
    routed_path = str(tmp_path / "routed")
    stores_df = spark.createDataFrame([("AB1",), ("AB1",)], "store_id string")
    rows = [
        make_arrival(1),
        make_arrival(2, day="2024-02-24"),
        make_arrival(3, day="2024-02-28"),
    ]
    rows += [make_arrival(4, store="ZZ9"), make_arrival(5, product="n/a")]
    harness.deliver(jobs.route_arrivals(harness.stream, stores_df, routed_path), *rows)
    assert_same_rows(
        jobs.read_routed(spark, routed_path).select(
            "arrival_id", "route", "raw.store_location"
        ),
        [(1, "accepted", None), (2, "late", None), (3, "bad_date", "Elm(")]
        + [(4, "unknown_store", "Elm("), (5, "keyless", "Elm(")],
    )


def test_only_tables_created_inside_transient_block_are_removed(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.transient_tables(spark):
        transient_file = Path(
            urlparse(scratch.materialize(retained_df).inputFiles()[0]).path
        )
        assert transient_file.exists()
    assert not transient_file.exists()
    assert retained_df.count() == 3


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_scratch_path(spark, "any").startswith(checkpoint_dir)

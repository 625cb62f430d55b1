"""Tests for curation, dimensions, compaction, versioning and failure recovery on synthetic data."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, expr

import tidyload
from tests.many_sales import generate_sales
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb, measured_work
from tidyload.catalog import get_equivalent_sql, get_jobs
from tidyload.operators.cleaner import clean
from tidyload.plans.feeds import SALES_SPEC, SALES_SCHEMA, daily_feed
from tidyload.sources.parquet import truncate_partitions
from tidyload.warehouse import queries
from tidyload.warehouse.compaction import DatePartitionedTable
from tidyload.warehouse.star_schema import StarSchema
from tidyload.warehouse.versions import VersionedTable

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
FRIDAY = date(2024, 3, 1)


def test_each_curation_stage_removes_one_duplicate_type(spark, tmp_path, capsys):
    sale = (
        "AB1",
        "Port Ash",
        "Toys",
        "00000042",
        "$0.3",
        "$0.1",
        "$0.1",
        "$0.2",
        "2024-03-01",
    )
    variants = [
        {},
        {"sale_date": "2024-02-26"},
        {"mrp": "0,30", "sale_date": "01/03/2024"},
        {"product_id": "00000043"},
        {"store_location": "Prt Ash"},
        {"product_category": None},
        {"sp": "N/A"},
        {"cp": ""},
    ]
    rows = [
        tuple((dict(zip(SALES_SPEC.raw_names, sale)) | overrides).values())
        for overrides in variants
    ]
    curated_df = queries.curated_sales_load(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert_same_rows(
        curated_df, [(*sale[:4], 0.3, 0.1, 0.1, 0.2, day) for day in (MONDAY, FRIDAY)]
    )
    assert [char for char in capsys.readouterr().out if char.isdigit()] == list(
        "8765432"
    )


def test_curation_matches_sequential_sql_stages(spark, odd_dir):
    rounding_sql = ", ".join(
        f"if(filled = '{name}', round({name}, 6), {name}) AS {name}"
        for name in ("mrp", "discount", "sp")
    )
    stages = {
        "product_id_typo_clusters": "sales.* REPLACE (canonical_id AS product_id) "
        "FROM sales JOIN stage USING (product_id)",
        "location_spelling_clusters": "sales.* REPLACE (canonical_location AS store_location) "
        "FROM sales LEFT JOIN stage USING (store_location)",
        "fill_missing_text": "* EXCLUDE (location_filled, category_filled) FROM stage",
        "fill_missing_amounts": f"* EXCLUDE (filled) REPLACE ({rounding_sql}) FROM stage",
        "drop_partial_duplicates": "* FROM stage",
    }
    with connect_duckdb(odd_dir) as connection:
        connection.execute(
            f"CREATE TABLE sales AS {get_equivalent_sql(get_jobs()['clean_with_recovery'])}"
        )
        for name, selection in stages.items():
            [sql_path] = Path(tidyload.__file__).parent.rglob(f"{name}.sql")
            connection.execute(
                f"CREATE OR REPLACE TABLE stage AS {sql_path.read_text()}"
            )
            connection.execute(
                f"CREATE OR REPLACE TABLE sales AS SELECT DISTINCT {selection}"
            )
        expected = connection.sql("FROM sales").fetchall()
    assert_same_rows(queries.curated_sales_load(spark, odd_dir), expected)


def test_curation_of_empty_input_produces_empty_target(spark, empty_dir):
    curated_df = queries.curated_sales_load(spark, empty_dir)
    assert curated_df.columns == SALES_SPEC.names and curated_df.isEmpty()


def test_surrogate_key_is_stable_when_store_is_absent_from_a_load(spark, tmp_path):
    def load(*stores):
        rows = [(store, location, None, "7", *[None] * 5) for store, location in stores]
        star_schema = StarSchema(spark, str(tmp_path))
        star_schema.load(spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1))
        return star_schema

    load(("M", "Elm"))
    load(("Z", None), ("A", "Oak"))
    facts = load(("M", None), ("A", "Ash")).read()
    expected = [(1, "M", None), (2, "A", "Ash")]
    assert_same_rows(facts.select("store_key", "store_id", "store_location"), expected)


def test_load_scans_sales_once_for_dimensions_and_once_for_facts(spark, tmp_path):
    sales = generate_sales(spark, n_products=100, n_days=200)
    star_schema = StarSchema(spark, str(tmp_path))
    with measured_work(spark) as metrics:
        star_schema.load(sales)
    assert_same_rows(star_schema.read().select(*SALES_SPEC.names), sales.collect())
    # The third scan materializes the input.
    assert metrics.read_rows < 3.5 * sales.count()


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_compaction_preserves_all_rows_in_one_file_per_date(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    arrivals = daily_feed(spark, data_dir).withColumn(
        "arrival_day", expr("date(arrived_at)")
    )
    compacted_df = queries.compact_loaded_table(spark, data_dir)
    expected = clean(arrivals, SALES_SPEC, within=["arrival_day"]).select(
        *SALES_SPEC.names, "arrival_day"
    )
    assert_same_rows(compacted_df.drop("data_file"), expected.collect())
    files = compacted_df.select("date", "data_file").distinct()
    assert files.count() == expected.select("date").distinct().count()


@pytest.fixture
def scattered(spark, tmp_path):
    """Build a table with compact (Monday), fragmented (Tuesday, null) and large-file (Friday) partitions."""
    rows = [(n, MONDAY, MONDAY) for n in range(3)] + [
        (n, FRIDAY, FRIDAY) for n in range(200)
    ]
    rows += [
        (n, day, date(2024, 4, 1 + n % 9)) for n in range(25) for day in (TUESDAY, None)
    ]
    schema = "n int, date date, delivered date"
    table = DatePartitionedTable(spark, str(tmp_path), schema, rows_per_file=10)
    table.append_deliveries(spark.createDataFrame(rows, schema), "delivered")
    return table, rows


def assert_table_layout(table, rows):
    assert_same_rows(table.read().select("n", "date", "delivered"), rows)
    row_counts = Counter(table.read().select("date", "data_file").collect())
    max_files = Counter({MONDAY: 1, TUESDAY: 3, None: 3, FRIDAY: 20})
    assert (
        max(row_counts.values()) <= 20
        and Counter(day for day, _ in row_counts) <= max_files
    )


def test_rewrites_only_partitions_that_need_compaction(scattered):
    table, rows = scattered
    files_before = set(table.read().inputFiles())
    table.compact()
    files_after = set(table.read().inputFiles())
    assert_table_layout(table, rows)
    assert files_before & files_after == {
        file for file in files_before if f"date={MONDAY}" in file
    }
    table.compact()
    assert set(table.read().inputFiles()) == files_after


def test_compaction_recovers_from_interrupted_partition_overwrite(
    scattered, tmp_path, monkeypatch
):
    def truncate_and_fail(_, df):
        truncate_partitions(df, str(tmp_path), "date", [str(TUESDAY)])
        raise OSError("made-up outage")

    table, rows = scattered
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(DatePartitionedTable, "_replace_partitions", truncate_and_fail)
        table.compact()
    table.compact()
    assert_table_layout(table, rows)


def test_versions_survive_failed_load_and_support_rollback(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert [table.publish(spark.range(n_rows)) for n_rows in (1, 2, 0)] == [1, 2, 3]
    with pytest.raises(Exception, match="outage"):
        table.publish(
            spark.range(9).filter(assert_true(col("id") < 8, "outage").isNull())
        )
    assert table.versions() == [1, 2, 3] and table.read().isEmpty()

    assert table.roll_back(2) == 4
    assert table.expire(keep=2) == [] and len(list((tmp_path / "data").iterdir())) == 2
    assert {version: table.read(version).count() for version in table.versions()} == {
        3: 0,
        4: 2,
    }
    with pytest.raises(ValueError, match="no version 2"):
        table.read(2)


def test_expire_reports_data_from_earlier_runs_without_deleting_it(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    reopened = VersionedTable(spark, str(tmp_path))
    reopened.publish(spark.range(2))
    [orphaned_path] = reopened.expire(keep=1)
    assert reopened.versions() == [2] and spark.read.parquet(orphaned_path).count() == 1

"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb

TABLES = (
    "raw_transactions",
    "daily_transactions",
    "uploads",
    "upload_lines",
    "price_updates",
    "store_directory",
    "reviewed_transactions",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the expected rows in any order, with a tolerance for floats."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    """Return the text of a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_plan_nodes(df, node_name):
    """Execute a DataFrame planned with AQE disabled and return the plan nodes with this name."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return [node for node in nodes if node.nodeName() == node_name]


@contextmanager
def measured_work(spark):
    """Yield an object that is populated with the block's stage metrics on exit.

    ``shuffled_rows`` counts shuffle records written, ``read_rows`` counts rows across all scans,
    and ``tasks`` lists the completed task count per stage. ``shuffled_bytes_per_task`` is the
    highest average shuffle read per task of any stage.
    """
    sc = spark.sparkContext
    group_prefix = uuid.uuid4().hex
    metrics = SimpleNamespace()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    # Stage IDs are sequential, so two marker jobs also bracket stages run by streaming threads.
    def run_marker_job(name):
        sc.setLocalProperty("spark.jobGroup.id", group_prefix + name)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(
            tracker.getJobInfo(
                tracker.getJobIdsForGroup(group_prefix + name)[0]
            ).stageIds
        )

    start_stage_id = run_marker_job("start")
    yield metrics
    stage_ids = filter(
        tracker.getStageInfo, range(start_stage_id + 1, run_marker_job("end"))
    )
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.read_rows = sum(stage.inputRecords() for stage in stages)
    metrics.tasks = [stage.numCompleteTasks() for stage in stages]
    metrics.shuffled_bytes_per_task = max(
        stage.shuffleReadBytes() / max(1, stage.numCompleteTasks()) for stage in stages
    )


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return non_floats, floats


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

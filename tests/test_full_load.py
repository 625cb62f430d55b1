"""Test landing, settings, the full load and its CLI. All rows and credentials are synthetic."""

import os
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

import tidyload
from tests.support import assert_same_rows
from tidyload import cli
from tidyload.plans.feeds import RAW_SCHEMA, SALES_SPEC, SALES_HEADER
from tidyload.sources.csv_files import CsvLocation

HEADER = ",".join(SALES_HEADER)
LINE = 'AB1,"Port, ""Ash""",Toys,0042X,$5,$3,$0,$5,2024-03-01'
SALE = ("AB1", "Port Ash", "Toys", "0042", 5.0, 3.0, 0.0, 5.0, date(2024, 3, 1))
MINIMAL_LINE = "CD2,,,7"
MINIMAL_SALE = ("CD2", None, None, "7", None, None, None, None, None)
MISSING_KEY_LINE = ",Elm,Tea,7,$5,$3,$0,$5,2024-03-01"

OBJECT_STORE_ENV = {
    "S3_ENDPOINT_URL": "http://objects.example:9000",
    "AWS_ACCESS_KEY_ID": "reader",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    "BRONZE_BUCKET": "landing",
    "RAW_OBJECT_KEY": "raw/sales.csv",
}
DATABASE_ENV = {
    "POSTGRES_HOST": "db.example",
    "POSTGRES_DB": "shop",
    "POSTGRES_USER": "loader",
    "POSTGRES_PASSWORD": "made-up-secret",
}
DISABLE_SPARK_UI_ENV = {
    "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
}


def write_csv_file(path, *lines):
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return CsvLocation(str(path))


def test_csv_reader_maps_columns_by_position_and_tolerates_ragged_rows(spark, tmp_path):
    path = tmp_path / "ragged.csv"
    path.write_text(
        '\nc,b,a\n1\n\n1,2,3,4\n"", x ,"y,""z"""\nc,b,a\n', encoding="utf-8"
    )
    assert_same_rows(
        CsvLocation(str(path)).read(spark, ["a", "b", "c"]),
        [("1", None, None), ("1", "2", "3"), (None, " x ", 'y,"z"'), ("c", "b", "a")],
    )


def test_landing_overwrites_existing_files_and_writes_header_to_each_file(
    spark, tmp_path
):
    landing = CsvLocation(str(tmp_path / "new" / "landing"))
    landing.land(spark.createDataFrame([("old",) * 9], RAW_SCHEMA), SALES_HEADER)
    dirty_row = (" a ", "\t", '"', "x,y", "\\", "#", "é😀", "NULL", "\\N")
    rows = [(None,) * 9, SALES_HEADER, dirty_row] * 2
    landing.land(spark.createDataFrame(rows, RAW_SCHEMA).repartition(3), SALES_HEADER)
    files = list(Path(landing.uri).glob("*.csv"))
    assert len(files) > 1
    assert all(
        file.read_text(encoding="utf-8").startswith(HEADER + "\n") for file in files
    )
    assert_same_rows(landing.read(spark, SALES_SPEC.raw_names), rows)


@pytest.mark.usefixtures("spark")
def test_cli_lands_loads_and_verifies(tmp_path, capsys):
    environ = {
        "LOCAL_DATASET_PATH": write_csv_file(
            tmp_path / "export.csv", LINE, LINE, MINIMAL_LINE
        ).uri,
        "LOCAL_INPUT_PATH": str(tmp_path / "landing"),
        "LOCAL_OUTPUT_PATH": str(tmp_path / "sales"),
    }
    assert [cli.main([command], environ) for command in ("land", "load", "verify")] == [
        0,
        0,
        0,
    ]
    stdout = capsys.readouterr().out
    assert "3 raw rows, 2 clean, 1 removed" in stdout and "holds 2 rows" in stdout


def test_failed_load_retries_then_exits_with_error(tmp_path):
    paths = {
        "LOCAL_INPUT_PATH": f"{tmp_path}/absent.csv",
        "LOCAL_OUTPUT_PATH": f"{tmp_path}/out",
    }
    process = subprocess.run(
        [
            sys.executable,
            "-m",
            "tidyload",
            "load",
            "--retries",
            "1",
            "--retry-delay",
            "0",
        ],
        cwd=Path(tidyload.__file__).parents[1],
        env=os.environ | paths | DISABLE_SPARK_UI_ENV,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "retrying" in process.stderr and "tidyload load failed" in process.stderr
    assert not (tmp_path / "out").exists()

"""Tests for quarantining rejected rows. All rows are synthetic, some deliberately corrupted."""

from datetime import datetime

import pytest
from tests.support import assert_same_rows
from tidyload.plans.feeds import ARRIVAL_SCHEMA, SALES_SPEC
from tidyload.plans.guarded_loads import load_and_quarantine
from tidyload.sources.parquet import ParquetTarget

MORNING = datetime(2024, 3, 2, 9)
NOON = datetime(2024, 3, 2, 12)
SALE = ("AB1", "Elm", "Tea", "42", "$5", "$3", "$0", "$5", "2024-03-01")


def make_raw_sale(**overrides):
    return tuple((dict(zip(SALES_SPEC.raw_names, SALE)) | overrides).values())


def run_quarantine(arrivals, output_dir):
    target, quarantine = [
        ParquetTarget(str(output_dir / name)) for name in ("sales", "quarantine")
    ]
    load_and_quarantine(arrivals, target, quarantine)
    return quarantine.read(arrivals.sparkSession)


def test_quarantines_rows_with_missing_keys_when_input_has_no_duplicates(
    spark, tmp_path
):
    invalid_sale = make_raw_sale(store_id=" ")
    arrivals = spark.createDataFrame(
        [(1, NOON, *SALE), (2, NOON, *invalid_sale)], ARRIVAL_SCHEMA
    )
    assert_same_rows(
        run_quarantine(arrivals, tmp_path), [(2, *invalid_sale, "no_store_id", None)]
    )
    assert run_quarantine(arrivals.limit(0), tmp_path).isEmpty()

"""Test the column functions on synthetic, deliberately corrupted values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tidyload.functions import dates, hashing, text

DAY = date(2021, 3, 4)


@pytest.mark.parametrize(
    "layout", ["yy-MM-dd", "yyyy-MM", "yyyy-MMM-dd", "yyyy-MM-dd-dd"]
)
def test_date_format_requires_year_month_and_day_exactly_once(spark, layout):
    with pytest.raises(ValueError, match="date layout"):
        dates.parse_date(col("value"), layout)


def test_row_hashes_distinguish_null_positions_and_column_boundaries(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("ab", "c"), ("a", "bc")]
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprint = hashing.fingerprint("a", "b")
    hashes_df = df.select(
        hashing.row_hash("a", "b"), fingerprint["high"], fingerprint["low"]
    )
    assert len({value for row in hashes_df.collect() for value in row}) == 3 * len(
        pairs
    )

"""Cleaning rules for the retail chain's three feeds: sales, stores and prices."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tidyload.functions.dates import parse_date, recover_date
from tidyload.functions.money import HALF_CENT, parse_money, recover_money
from tidyload.functions.text import (
    UNICODE_WORD_CHARS,
    digits_only,
    empty_to_null,
    tidy_words,
    trim_text,
)
from tidyload.operators.cleaner import (
    CleaningSpec,
    ColumnSpec,
    clean,
    repair_and_require_keys,
)
from tidyload.sources.parquet import read_table

# Column headers of a sales file, in order.
SALES_HEADER = (
    "STORE_ID",
    "STORE_LOCATION",
    "PRODUCT_CATEGORY",
    "PRODUCT_ID",
    "MRP",
    "CP",
    "DISCOUNT",
    "SP",
    "Date",
)

TEXT_COLUMNS = ("store_id", "store_location", "product_category", "product_id")

# List price, cost price, discount (an amount, not a rate) and selling price.
AMOUNTS = ("mrp", "cp", "discount", "sp")

SALES_SCHEMA = (
    "store_id string, store_location string, product_category string, product_id string, "
    "mrp double, cp double, discount double, sp double, date date"
)

# A sale counts as late-arriving if it takes more than this many days to arrive.
LATE_AFTER_DAYS = 2

_LABEL_RULES = (trim_text, empty_to_null)
_PRODUCT_ID_RULES = (digits_only, empty_to_null)
_DAY_FIRST_DATE_RULES = (partial(parse_date, layout="dd/MM/yyyy"),)


def _null_to_false(flag: Column) -> Column:
    return coalesce(flag, lit(False))


SALES_SPEC = CleaningSpec(
    columns=(
        ColumnSpec("store_id", _LABEL_RULES),
        ColumnSpec("store_location", (tidy_words, empty_to_null)),
        ColumnSpec("product_category", _LABEL_RULES),
        ColumnSpec("product_id", _PRODUCT_ID_RULES),
        *[ColumnSpec(amount, (parse_money,)) for amount in AMOUNTS],
        ColumnSpec("date", (parse_date,), source="sale_date"),
    ),
    keys=("store_id", "product_id"),
)

RAW_SCHEMA = ", ".join(f"{name} string" for name in SALES_SPEC.raw_names)
ARRIVAL_SCHEMA = f"arrival_id bigint, arrived_at timestamp_ntz, {RAW_SCHEMA}"

SALES_RECOVERY_SPEC = SALES_SPEC.with_rules(
    date=(recover_date,), **{amount: (recover_money,) for amount in AMOUNTS}
)

STORES_SPEC = CleaningSpec(
    columns=(
        ColumnSpec("store_id", _LABEL_RULES),
        ColumnSpec(
            "store_location",
            (partial(tidy_words, allowed=UNICODE_WORD_CHARS), empty_to_null),
        ),
        ColumnSpec("opened_on", _DAY_FIRST_DATE_RULES),
        ColumnSpec("closed_on", _DAY_FIRST_DATE_RULES),
    ),
    keys=("store_id",),
)

PRICE_UPDATES_SPEC = CleaningSpec(
    columns=(
        ColumnSpec("update_id"),
        ColumnSpec("received_at"),
        ColumnSpec("product_id", _PRODUCT_ID_RULES),
        ColumnSpec("product_category", _LABEL_RULES),
        ColumnSpec("mrp", (parse_money,)),
        ColumnSpec("cp", (parse_money,)),
        ColumnSpec("valid_from", (parse_date,)),
        ColumnSpec("withdrawn", (_null_to_false,)),
    ),
    keys=("product_id", "valid_from"),
)


def is_unbalanced() -> Column:
    """Check whether a cleaned sale's selling price differs from list price minus discount."""
    return F.abs(col("mrp") - col("discount") - col("sp")) > HALF_CENT


def has_mixed_signs() -> Column:
    """Check for both positive and negative amounts, which no valid sale or refund has."""
    return (greatest(*AMOUNTS) > 0) & (least(*AMOUNTS) < 0)


def get_first_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Return the cleaned daily feed with each row's earliest arrival date in ``arrived_on``."""
    grouped_sales = repair_and_require_keys(
        arrivals_df, SALES_SPEC, keep=["arrived_at"]
    ).groupBy(*SALES_SPEC.names)
    return grouped_sales.agg(F.min("arrived_at").cast("date").alias("arrived_on"))


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine feed columns of the full sales export as strings."""
    export_df = read_table(spark, data_dir, "raw_transactions", small_splits=True)
    return export_df.select(*SALES_SPEC.raw_names)


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the full sales export."""
    return clean(raw_export(spark, data_dir), SALES_SPEC)


def clean_export_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the union of the full export and the daily feed."""
    feed_df = daily_feed(spark, data_dir).select(*SALES_SPEC.raw_names)
    return clean(raw_export(spark, data_dir).unionByName(feed_df), SALES_SPEC)


def daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily feed's ingestion log: ``arrival_id``, ``arrived_at`` and nine feed columns."""
    return read_table(spark, data_dir, "daily_transactions", small_splits=True)

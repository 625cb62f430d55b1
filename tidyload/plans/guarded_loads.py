"""Daily feed loads that quarantine rejected rows for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    min_by,
    struct,
    when,
)

from tidyload.operators.cleaner import clean, repair, repair_and_require_keys
from tidyload.operators.frames import all_not_null
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.operators.sparse_lookup import flag_possible_matches
from tidyload.plans.feeds import SALES_SPEC
from tidyload.plans.full_load import LoadMismatch, Target, count_rows
from tidyload.scratch import materialize, transient_tables
from tidyload.sources.parquet import truncate_partitions, write_partitioned


def load_and_quarantine(
    arrivals_df: DataFrame, target: Target, quarantine: Target
) -> None:
    """Overwrite ``target`` with the cleaned rows and ``quarantine`` with the rejected raw rows.

    A quarantined row has its ``arrival_id``, its raw values and a ``reason``: ``no_store_id``,
    ``no_product_id`` or ``duplicate``. For duplicates, ``kept_arrival_id`` references the earliest
    copy, which was loaded. Raises ``LoadMismatch`` if input and output row counts do not reconcile.
    """
    spark = arrivals_df.sparkSession
    first_arrival_id = min_by("arrival_id", struct("arrived_at", "arrival_id"))
    with transient_tables(spark):
        sales_df = materialize(
            repair_and_require_keys(
                arrivals_df, SALES_SPEC, keep=["arrival_id", "arrived_at"]
            )
            .groupBy(*SALES_SPEC.names)
            .agg(
                first_arrival_id.alias("kept_arrival_id"), count("*").alias("n_copies")
            )
        )
        target.replace(sales_df.select(*SALES_SPEC.names))
        duplicated_df = materialize(
            sales_df.filter(col("n_copies") > 1).drop("n_copies")
        )
        quarantine.replace(_build_quarantine_rows(arrivals_df, duplicated_df))

    n_input = arrivals_df.count()
    n_loaded = count_rows(spark, target)
    n_quarantined = count_rows(spark, quarantine)
    summary = f"{n_input} rows arrived, {n_loaded} were loaded and {n_quarantined} quarantined"
    if n_loaded + n_quarantined != n_input:
        raise LoadMismatch(summary)
    print(summary)


def publish_passing_deliveries(
    arrivals_df: DataFrame, target: str, held_back: str, max_invalid_percent: int = 5
) -> DataFrame:
    """Clean and publish daily deliveries that pass the quality gate; quarantine the rest as is.

    A delivery passes if rows missing a key and rows missing a date each make up at most
    ``max_invalid_percent``. Both directories are partitioned by ``arrival_day``. A reprocessed day
    ends up in only one of them, and other partitions are unchanged. Returns each delivery's
    validation result and its ``published_rows`` count.
    """
    arrivals_df = arrivals_df.withColumn("arrival_day", col("arrived_at").cast("date"))
    validation_lookup = Lookup(
        _validate_deliveries(arrivals_df, max_invalid_percent), ["arrival_day"]
    )
    validated_df = validation_lookup.join(arrivals_df, "inner")

    passed_df = clean(validated_df.filter("passed"), SALES_SPEC, within=["arrival_day"])
    failed_df = validated_df.filter(~col("passed")).select(*arrivals_df.columns)
    # Safe to collect: one row per calendar day.
    day_results = validation_lookup.table.select(
        col("arrival_day").cast("string"), "passed"
    ).collect()

    write_partitioned(failed_df, held_back, ["arrival_day"], keep_other_partitions=True)
    truncate_partitions(
        passed_df,
        target,
        "arrival_day",
        [day for day, passed in day_results if not passed],
    )
    published_df = write_partitioned(
        passed_df, target, ["arrival_day"], keep_other_partitions=True
    )
    truncate_partitions(
        failed_df,
        held_back,
        "arrival_day",
        [day for day, passed in day_results if passed],
    )

    counts_df = published_df.groupBy("arrival_day").agg(
        count("*").alias("published_rows")
    )
    return validation_lookup.table.join(counts_df, "arrival_day", "left").fillna(
        {"published_rows": 0}
    )


def _build_quarantine_rows(
    arrivals_df: DataFrame, duplicated_df: DataFrame
) -> DataFrame:
    candidates_df = _find_quarantine_candidates(arrivals_df, duplicated_df)
    repaired_df = repair(
        candidates_df,
        SALES_SPEC,
        keep=["arrival_id", struct(*SALES_SPEC.raw_names).alias("raw")],
    )
    reason = (
        when(isnull("store_id"), "no_store_id")
        .when(isnull("product_id"), "no_product_id")
        .when(col("arrival_id") != col("kept_arrival_id"), "duplicate")
    )
    return (
        lookup_join(materialize(repaired_df), duplicated_df, SALES_SPEC.names)
        .select("arrival_id", "raw.*", reason.alias("reason"), "kept_arrival_id")
        .filter(col("reason").isNotNull())
    )


def _find_quarantine_candidates(
    arrivals_df: DataFrame, duplicated_df: DataFrame
) -> DataFrame:
    """Return raw rows that lack a key or may match a duplicated sale on store, product and date.

    No other row can be rejected, so the rest skip the second full repair and the shuffle.
    """
    match_cols = [*SALES_SPEC.keys, "date"]
    raw_struct = struct("arrival_id", *SALES_SPEC.raw_names).alias("raw")
    repaired_df = repair(arrivals_df, SALES_SPEC, keep=[raw_struct]).select(
        "raw", *match_cols
    )
    flagged_df = flag_possible_matches(
        repaired_df, duplicated_df, match_cols, "may_repeat"
    )
    return flagged_df.filter(col("may_repeat") | ~all_not_null(SALES_SPEC.keys)).select(
        "raw.*"
    )


def _validate_deliveries(arrivals_df: DataFrame, max_invalid_percent: int) -> DataFrame:
    deliveries = repair(arrivals_df, SALES_SPEC, keep=["arrival_day"]).groupBy(
        "arrival_day"
    )
    counts_df = deliveries.agg(
        count("*").alias("raw_rows"),
        count_if(~all_not_null(SALES_SPEC.keys)).alias("keyless_rows"),
        count_if(isnull("date")).alias("undated_rows"),
    )
    highest_invalid_count = greatest("keyless_rows", "undated_rows")
    return counts_df.withColumn(
        "passed", highest_invalid_count * 100 <= col("raw_rows") * max_invalid_percent
    )

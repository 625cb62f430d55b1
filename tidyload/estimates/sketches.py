"""Estimate row counts, distinct products, quantiles and frequent values with Spark's sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    weekday,
    when,
    xxhash64,
)

from tidyload.functions.hashing import row_hash
from tidyload.operators.cleaner import CleaningSpec, repair
from tidyload.operators.frames import all_not_null
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import lookup_join
from tidyload.operators.ordering import top_n_per_group

# Table-wide sketches are pre-aggregated into this many shards to parallelize the merge.
_N_SHARDS = 64

# HyperLogLog standard error: 1.6% per shard (0.2% overall) for rows, and 0.6% for products.
_ROW_SKETCH_BITS = 12
_PRODUCT_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1/5,000.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The error in a frequent value's count is at most 1/2,300 of the total row count.
_MAX_ITEMS_TRACKED = 4096
_EXTRA_CANDIDATES_PER_RANK = 4


def estimate_row_counts(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Count raw and missing-key rows, and estimate clean and removed rows, without shuffling rows.

    Duplicate rows hash to the same shard, so the per-shard distinct counts can be summed.
    """
    digest = col("digest")
    hashed_df = repair(raw_df, spec).select(
        when(all_not_null(spec.keys), row_hash(*spec.names)).alias("digest")
    )
    shard_counts = hashed_df.groupBy(pmod(digest, _N_SHARDS)).agg(
        count("*").alias("n_rows"),
        count(digest).alias("n_keyed"),
        hll_sketch_estimate(hll_sketch_agg(digest, _ROW_SKETCH_BITS)).alias(
            "n_distinct"
        ),
    )
    n_rows, n_keyed, n_distinct = [
        coalesce(F.sum(name), lit(0)) for name in ("n_rows", "n_keyed", "n_distinct")
    ]
    n_clean = least(n_distinct, n_keyed)
    return shard_counts.agg(
        n_rows.alias("raw_rows"),
        (n_rows - n_keyed).alias("keyless_rows"),
        n_clean.alias("est_clean_rows"),
        (n_rows - n_clean).alias("est_removed_rows"),
    )


def build_weekly_product_sketches(sales: DataFrame) -> DataFrame:
    """Build a product HLL sketch per store and week (Monday start). Duplicates have no effect."""
    week_start = date_sub("date", weekday("date")).alias("week_start")
    store_weeks = sales.filter(col("date").isNotNull()).groupBy("store_id", week_start)
    return store_weeks.agg(
        hll_sketch_agg("product_id", _PRODUCT_SKETCH_BITS).alias("products")
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per store-week, store and overall from the weekly sketches."""
    merged_sketch = hll_union_agg("products").alias("products")
    stores = sketches.groupBy("store_id").agg(merged_sketch)
    total = stores.groupBy(lit("total").alias("grain")).agg(merged_sketch)
    rollup_df = (
        sketches.withColumn("grain", lit("week"))
        .unionByName(stores.withColumn("grain", lit("store")), allowMissingColumns=True)
        .unionByName(total, allowMissingColumns=True)
    )
    estimate = hll_sketch_estimate("products").alias("est_products")
    return rollup_df.select("grain", "store_id", "week_start", estimate)


def estimate_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_values``, ``p01``, ``p50`` and ``p99`` per group and column with non-null data."""

    def summarize(name: str) -> Column:
        quantiles = percentile_approx(
            name, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            *[quantiles[index].alias(label) for index, label in enumerate(_QUANTILES)],
        )

    summary_df = df.groupBy(group_col).agg(
        array(*map(summarize, columns)).alias("summaries")
    )
    return summary_df.select(group_col, inline("summaries")).filter(col("n_values") > 0)


def estimate_frequent_values(raw_df: DataFrame, n: int = 10) -> DataFrame:
    """Rank the ``n`` most frequent non-null values of each string column.

    A top-k sketch returns the values whose counts exceed its error bound, or all values if
    cardinality is low. Since it may return none, the minimum hash in each of a few buckets provides
    fallback candidates. Only candidates are counted, so shuffles stay small at any cardinality.
    """
    digest = xxhash64("column_name", "raw_value").alias("digest")
    values = (
        raw_df.unpivot([], raw_df.columns, "column_name", "raw_value")
        .dropna()
        .select("*", digest)
    )
    buckets = values.groupBy(
        "column_name", pmod("digest", lit(_EXTRA_CANDIDATES_PER_RANK * n))
    )
    fallback_candidates = buckets.agg(F.min("digest").alias("digest")).select("digest")
    candidates = (
        _get_top_k_candidates(raw_df, n).select(digest).union(fallback_candidates)
    )
    matched_df = lookup_join(values, candidates, ["digest"], "left_semi")
    counts = value_counts(matched_df, "column_name", "raw_value")
    ranked_df = top_n_per_group(
        counts, ["column_name"], [desc("n_rows"), "raw_value"], n, "value_rank"
    )
    estimate = col("n_rows").alias("est_rows")
    return ranked_df.select("column_name", "value_rank", "raw_value", estimate)


def _get_top_k_candidates(raw_df: DataFrame, n: int) -> DataFrame:
    def aggregate_sketch(function_name: str, name: str) -> Column:
        return call_function(function_name, col(name), lit(_MAX_ITEMS_TRACKED)).alias(
            name
        )

    def estimate_top_values(name: str) -> Column:
        # Request one extra item because null can occupy a top-k slot.
        return call_function("approx_top_k_estimate", col(name), lit(n + 1)).alias(name)

    return (
        raw_df.groupBy(pmod(spark_partition_id(), _N_SHARDS))
        .agg(
            *[
                aggregate_sketch("approx_top_k_accumulate", name)
                for name in raw_df.columns
            ]
        )
        # Combining zero sketches fails. Group by a constant so empty input produces no groups.
        .groupBy(lit("all"))
        .agg(
            *[aggregate_sketch("approx_top_k_combine", name) for name in raw_df.columns]
        )
        .select(*map(estimate_top_values, raw_df.columns))
        .unpivot([], raw_df.columns, "column_name", "top")
        .select("column_name", inline("top").alias("raw_value", "n_rows"))
        .dropna()
    )

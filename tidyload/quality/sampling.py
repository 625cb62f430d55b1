"""Sampling of raw rows for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from tidyload.operators.lookup import join_null_safe
from tidyload.operators.ordering import top_n_per_group


def stratified_sample(
    df: DataFrame, stratum: Column, id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows uniformly from each stratum.

    Selects the rows with the lowest hash of ``seed`` and the unique ``id_col``, so the sample does
    not depend on row order, partitioning or task retries. ``draw_no`` numbers each stratum's sampled
    rows in ``id_col`` order, and ``stratum_rows`` is the stratum's total row count.
    """
    with_stratum = df.withColumn("stratum", stratum)
    hash_order = [xxhash64(lit(seed), id_col), col(id_col)]
    sampled = top_n_per_group(
        with_stratum, ["stratum"], hash_order, size, rank="_lot"
    ).withColumn(
        "draw_no", row_number().over(Window.partitionBy("stratum").orderBy(id_col))
    )
    stratum_sizes = with_stratum.groupBy("stratum").agg(
        count("*").alias("stratum_rows")
    )
    return join_null_safe(sampled, stratum_sizes, ["stratum"]).select(
        "stratum", "draw_no", "stratum_rows", *df.columns
    )

"""Bloom filter joins against a large lookup table that few input rows match.

Even when a table is too large to broadcast, its Bloom filter can be. Rows rejected by the filter
skip the shuffle, and only the remaining candidates go through the exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyload.operators.bloom import (
    get_broadcast_capacity,
    build_bloom_filter,
    probe_bloom_filter,
)
from tidyload.operators.lookup import Lookup
from tidyload.scratch import materialize


def sparse_join(df: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Return the same result as ``lookup.join`` without shuffling rows that cannot match.

    Joins that keep unmatched rows scan ``df`` several times, so it should be cheap and deterministic.
    """
    if lookup.is_broadcast:
        return lookup.join(df, how)
    flagged_df = flag_possible_matches(df, lookup.table, lookup.keys, "_may_match")
    candidates_df = flagged_df.filter("_may_match").drop("_may_match")
    if how in ("inner", "left_semi"):
        return lookup.join(materialize(candidates_df), how)
    unmatched_df = flagged_df.filter("NOT _may_match").drop("_may_match")
    return materialize(lookup.join(candidates_df, how)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, false only if a row's ``keys`` are not in the materialized ``lookup_df``.

    The Bloom filter is capped at the broadcast limit. Excess keys only add false positives.
    """
    # Use positional column names to avoid collisions with the Bloom filter's internal columns.
    aliases = {column: f"_{index}" for index, column in enumerate(df.columns)}
    key_aliases = [aliases[key] for key in keys]
    n_keys = min(lookup_df.count(), get_broadcast_capacity(df.sparkSession))
    bloom_df = materialize(
        build_bloom_filter(
            lookup_df.select(*keys).toDF(*key_aliases), key_aliases, n_keys
        )
    )
    probed_df = probe_bloom_filter(
        df.toDF(*aliases.values()), key_aliases, bloom_df, flag_col
    )
    return probed_df.toDF(*df.columns, flag_col)

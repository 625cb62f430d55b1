"""Remove partial duplicates: rows that are covered (subsumed) by a more complete row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, lit, when

from tidyload.functions.hashing import row_hash
from tidyload.operators.comparison import prefilter_by_hash, get_prefilter_capacity
from tidyload.operators.frames import null_bitmask
from tidyload.operators.lookup import Lookup, join_null_safe
from tidyload.operators.sparse_lookup import flag_possible_matches, sparse_join
from tidyload.scratch import ensure_materialized, materialize

_MAX_OPTIONAL_COLUMNS = 16


def drop_covered_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each row that equals another row with the same ``keys`` after nulling some values.

    This avoids pairwise comparison. The null patterns that occur are listed per key, at most 2^n
    for n non-key columns. Every row is masked with each pattern that is a strict superset of its
    own, and an incomplete row is covered if it equals one of these masked rows. Both sides are
    prefiltered by each other's hashes, so only candidate matches are shuffled for the exact join.
    """
    optional_cols = [name for name in rows.columns if name not in keys]
    if len(optional_cols) > _MAX_OPTIONAL_COLUMNS:
        raise ValueError(
            f"at most {_MAX_OPTIONAL_COLUMNS} columns may stand beside the keys"
        )
    bitmask_df = ensure_materialized(rows).withColumn(
        "_nulls", null_bitmask(optional_cols)
    )
    incomplete_df = materialize(bitmask_df.filter("_nulls != 0"))
    masked_df = materialize(
        _prefilter_candidates(
            _generate_masked_rows(bitmask_df, incomplete_df, keys, optional_cols),
            incomplete_df,
        )
    )

    flagged_df = flag_possible_matches(
        incomplete_df, masked_df, rows.columns, "_suspect"
    )
    candidates_df = flagged_df.filter("_suspect")
    non_candidates_df = flagged_df.filter("NOT _suspect")
    unmatched_df = join_null_safe(
        candidates_df, masked_df.distinct(), rows.columns, "left_anti"
    )
    uncovered_df = non_candidates_df.unionByName(unmatched_df).drop("_suspect")
    return bitmask_df.filter("_nulls = 0").unionByName(uncovered_df).drop("_nulls")


def _generate_masked_rows(
    bitmask_df: DataFrame,
    incomplete_df: DataFrame,
    keys: Sequence[str],
    optional_cols: Sequence[str],
) -> DataFrame:
    """Mask each row with every null pattern of its key that is a strict superset of its own.

    An incomplete row can only cover rows with multiple nulls, so it joins to fewer patterns than a
    complete row. The join key is a hash; a collision only adds masked rows, which keep their keys.
    """
    row_pattern = col("_nulls")
    target_pattern = col("_pattern")

    def build_join_key(is_complete: Column) -> Column:
        return row_hash(*keys, is_complete).alias("_list")

    def mask_column(name: str) -> Column:
        return when(
            target_pattern.bitwiseAND(2 ** optional_cols.index(name)) == 0, col(name)
        ).alias(name)

    patterns_for_complete = incomplete_df.select(build_join_key(lit(True)), row_pattern)
    patterns_for_incomplete = incomplete_df.filter(bit_count(row_pattern) > 1).select(
        build_join_key(lit(False)), row_pattern
    )
    patterns = (
        patterns_for_complete.union(patterns_for_incomplete)
        .distinct()
        .withColumnRenamed("_nulls", "_pattern")
    )
    return (
        sparse_join(
            bitmask_df.select("*", build_join_key(row_pattern == 0)),
            Lookup(patterns, ["_list"]),
            "inner",
        )
        .filter(
            (target_pattern != row_pattern)
            & (target_pattern.bitwiseAND(row_pattern) == row_pattern)
        )
        .select(*keys, *map(mask_column, optional_cols))
    )


def _prefilter_candidates(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` by hash, or by Bloom filter if the hashes are too large to broadcast."""
    n_reference_rows = reference_df.count()
    if n_reference_rows <= get_prefilter_capacity(rows.sparkSession):
        return prefilter_by_hash(rows, reference_df, n_reference_rows)
    flagged_df = flag_possible_matches(rows, reference_df, rows.columns, "_may_match")
    return flagged_df.filter("_may_match").drop("_may_match")

"""Sigma clipping: iteratively remove each group's outliers until none remain.

Both strategies operate on counts of distinct values. Low-cardinality groups, by far the most
common, run every pass on an array within a single row. High-cardinality groups stay distributed
and take two aggregations per pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.scratch import materialize


@dataclass(frozen=True)
class ClipRule:
    """Outlier rule: more than ``sigmas`` standard deviations plus ``slack`` from the mean."""

    sigmas: float = 3.0
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.sigmas <= 1 or self.slack < 0:
            raise ValueError(
                "clipping at one deviation or less could discard every value"
            )

    def is_extreme(self, value: Column, mean: Column, variance: Column) -> Column:
        """Return whether ``value`` is an outlier, given the group mean and population variance."""
        return F.abs(value - mean) > self.sigmas * sqrt(variance) + self.slack


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    rule: ClipRule,
    values_per_row: int = 20_000,
) -> DataFrame:
    """Return per ``key``: ``n_values``, ``n_kept``, ``low``, ``high``, ``mean`` and ``n_passes``.

    ``n_passes`` counts the passes that removed at least one value. ``values_per_row`` is the
    maximum number of distinct values collected into one row; it does not affect the result.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = materialize(
        value_counts(non_null_df, key, col(value_col).cast("double").alias("value"))
    )
    sizes_df = counts_df.groupBy(key).agg(F.count("*").alias("_size"))
    large_groups = Lookup(
        sizes_df.filter(col("_size") > values_per_row), [key], n_groups=F.count("*")
    )
    if not large_groups.measures["n_groups"]:
        return _clip_in_rows(counts_df, key, rule)
    return _clip_in_rows(
        large_groups.join(counts_df, "left_anti"), key, rule
    ).unionByName(
        _clip_across_rows(large_groups.join(counts_df, "left_semi"), key, rule)
    )


def _clip_in_rows(counts_df: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    def build_state(inliers: Column, n_passes: Column) -> Column:
        return struct(inliers.alias("kept"), n_passes.alias("n_passes"))

    def run_pass(state: Column, pass_index: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            return build_state(
                inliers, state.n_passes + (size(inliers) < size(state.kept)).cast("int")
            )

        has_converged = state.n_passes < pass_index
        return when(has_converged, state).otherwise(
            _bind(_filter_inliers(state.kept, rule), update_state)
        )

    groups_df = counts_df.groupBy(key).agg(
        F.sum("n_rows").alias("n_values"),
        sort_array(collect_list(struct("value", "n_rows"))).alias("counts"),
    )
    # Each pass before convergence removes a distinct value, so the distinct count bounds the passes.
    pass_indices = sequence(lit(0), size("counts") - 1)
    final_state = aggregate(pass_indices, build_state(col("counts"), lit(0)), run_pass)
    inliers = col("kept")
    return groups_df.select(key, "n_values", inline(array(final_state))).select(
        key,
        "n_values",
        _n_rows(inliers).alias("n_kept"),
        array_min(inliers["value"]).alias("low"),
        array_max(inliers["value"]).alias("high"),
        _mean(inliers).alias("mean"),
        "n_passes",
    )


def _clip_across_rows(counts_df: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    value = col("value")
    n_rows = col("n_rows")
    mean = col("mean")

    def is_outlier(name: str) -> Column:
        return rule.is_extreme(col(name), mean, col("variance"))

    history = []
    for n_passes in count():
        counts_df = materialize(counts_df)
        means_df = counts_df.groupBy(key).agg(
            (F.sum(value * n_rows) / F.sum(n_rows)).alias("mean")
        )
        with_mean_df = lookup_join(counts_df, means_df, [key])
        stats_df = with_mean_df.groupBy(key, "mean").agg(
            (F.sum((value - mean) * (value - mean) * n_rows) / F.sum(n_rows)).alias(
                "variance"
            ),
            F.sum(n_rows).alias("n_kept"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        has_outliers = is_outlier("low") | is_outlier("high")
        group_stats = Lookup(stats_df, [key], n_unsettled=count_if(has_outliers))
        history.append(group_stats.table.withColumn("n_passes", lit(n_passes)))
        if not group_stats.measures["n_unsettled"]:
            break
        counts_df = (
            group_stats.join(counts_df)
            .filter(has_outliers & ~is_outlier("value"))
            .select(*counts_df.columns)
        )

    final_stats = max_by(
        struct("n_kept", "low", "high", "mean", "n_passes"), "n_passes"
    )
    group_stats = reduce(DataFrame.unionByName, history).groupBy(key)
    result_df = group_stats.agg(
        F.max("n_kept").alias("n_values"), final_stats.alias("last")
    )
    return result_df.select(key, "n_values", "last.*")


def _filter_inliers(counts: Column, rule: ClipRule) -> Column:
    """Apply one clipping pass to an array of value counts and return the inliers."""

    def filter_with_stats(mean: Column, variance: Column) -> Column:
        return F.filter(
            counts, lambda item: ~rule.is_extreme(item.value, mean, variance)
        )

    def filter_with_mean(mean: Column) -> Column:
        variance = _mean(counts, lambda value: (value - mean) * (value - mean))
        return _bind(variance, partial(filter_with_stats, mean))

    return _bind(_mean(counts), filter_with_mean)


def _mean(
    counts: Column, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    def add_weighted(acc: Column, item: Column) -> Column:
        return acc + item.n_rows * transform(item.value)

    return aggregate(counts, lit(0.0), add_weighted) / _n_rows(counts)


def _n_rows(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, item: acc + item.n_rows)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation per array element."""
    return F.transform(array(value), lambda bound: func(bound))[0]

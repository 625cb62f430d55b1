"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
documents whose hash is below a per-source threshold. The threshold comes from a histogram of sizes
by hash prefix, refining only the bucket where the budget runs out. The hash is independent of the
targets, so a smaller mix is always a subset of a larger one.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
)

from tidyload.functions.hashing import row_hash
from tidyload.llm.columns import restore_columns, stash_columns, split_words
from tidyload.operators.frames import add_pushdown_barrier
from tidyload.operators.lookup import Lookup, join_null_safe, lookup_join
from tidyload.operators.ordering import add_running_total
from tidyload.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    release,
)

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the mix columns ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    A budget of ``volume`` times the total document size is allocated by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_epochs`` times its own size, and the excess is
    redistributed to the others. Each source is within half a document of its target. Rows with the
    same ``doc_id`` and ``text`` count as one document and get the same ``copies``.

    ``size`` defaults to the word count and can be overridden, for example with a token count. Rows
    with a null or non-positive size get size 0 and no copies. Null is treated as a regular source,
    multiple weights for a source are summed, and sources without a positive weight get no copies.
    Existing columns with the four output names are overwritten.
    """
    _validate_budget(volume, max_epochs)
    sampling_columns = _measures(size, seed)
    staged = stash_columns(docs, **sampling_columns)
    sizes = materialize(staged.select(*sampling_columns))
    plan = _plan_sources(sizes, weights, volume, max_epochs)
    release(sizes)
    return restore_columns(
        _with_copies(add_pushdown_barrier(staged, ["size"]), plan),
        docs,
        *_RESULT_COLUMNS
    )


def mix_manifest(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Like ``mix_sources``, but return only ``doc_id``, ``source`` and the four mix columns.

    This scans the texts once instead of twice.
    """
    _validate_budget(volume, max_epochs)
    sampling_columns = [
        column.alias(name) for name, column in _measures(size, seed).items()
    ]
    sizes = materialize(docs.select("doc_id", *sampling_columns))
    plan = _plan_sources(sizes, weights, volume, max_epochs)
    return _with_copies(sizes, plan).select("doc_id", "source", *_RESULT_COLUMNS)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``epoch``."""
    sampled = mixed.filter(col("copies") > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(1), "copies")))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumn(
        "everything", lit(0)
    )
    ranked = add_running_total(
        sources, ["everything"], [asc_nulls_last("source")], lit(1)
    )
    weight = lit([float(weight) for weight in weights])[
        (col("running") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def _validate_budget(volume: float, max_epochs: int) -> None:
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs must be at least 1"
        )


def _measures(size: Column | None, seed: int) -> dict[str, Column]:
    size = F.size(split_words("text")) if size is None else size
    return {
        "source": col("source"),
        "size": greatest(size.cast("long"), lit(0)),
        "draw": shiftrightunsigned(
            row_hash("doc_id", "text", seed=seed), 64 - _HASH_BITS
        ),
    }


def _plan_sources(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Materialize each source's ``target``, number of full ``epochs`` and hash ``threshold``."""

    def build_plan() -> DataFrame:
        targets = _compute_targets(sizes, weights, volume, max_epochs)
        return join_null_safe(
            targets, _compute_hash_thresholds(sizes, targets), ["source"], "left"
        )

    return materialize_result(sizes.sparkSession, build_plan)


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = (col("draw") < col("threshold")).cast("long")
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return lookup_join(df, plan, ["source"]).withColumn("copies", copies)


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining ``budget``."""
    sources, metrics = materialize_with_metrics(
        join_null_safe(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy("source").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            ["source"],
            "left",
        ).withColumn("weight", greatest("weight", lit(0.0))),
        total_size=coalesce(F.sum("source_size"), lit(0)),
    )
    source_size = col("source_size")
    cap = source_size * max_epochs
    size_per_weight = _solve_size_per_weight(
        sources, cap, volume * metrics["total_size"]
    )
    target = least(col("weight") * size_per_weight, cap)
    rounded_target = F.round(target).cast("long")
    budget = rounded_target % greatest(source_size, lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        try_divide(rounded_target - budget, source_size).cast("long").alias("epochs"),
        budget.alias("budget"),
    )


def _solve_size_per_weight(
    sources: DataFrame, cap: Column, total_budget: float
) -> float:
    """Find the size per unit of weight by water-filling, until no more sources reach their cap."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight >= cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = (total_budget - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _compute_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that brings each source's sampled size closest to its budget."""
    budgets = targets.select("source", "budget")
    for shift in itertools.count(_HASH_BITS - _BITS_PER_LEVEL, -_BITS_PER_LEVEL):
        sizes = sizes.withColumn("bucket", shiftright("draw", shift))
        boundaries = Lookup(
            _find_boundary_buckets(sizes, budgets),
            ["source", "bucket"],
            n_divisible=count_if(col("first_draw") < col("last_draw")),
        )
        if not boundaries.measures["n_divisible"]:
            include_boundary = (2 * col("budget") >= col("bucket_size")).cast("long")
            threshold = col("first_draw") + include_boundary
            return boundaries.table.select("source", threshold.alias("threshold"))
        sizes = materialize(boundaries.join(sizes, "left_semi").hint("rebalance"))
        budgets = boundaries.table.select("source", "budget")


def _find_boundary_buckets(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each source's first over-budget bucket, with the ``budget`` remaining for it."""
    histogram = sizes.groupBy("source", "bucket").agg(
        F.sum("size").alias("bucket_size"),
        F.min("draw").alias("first_draw"),
        F.max("draw").alias("last_draw"),
    )
    cumulative_size = F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")
    )
    return (
        join_null_safe(histogram, budgets, ["source"])
        .withColumn("budget", col("budget") - cumulative_size + col("bucket_size"))
        .filter(col("budget").between(0, col("bucket_size") - 1))
    )

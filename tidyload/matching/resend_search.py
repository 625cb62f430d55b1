"""Find each sale's closest less corrupted match, using blocking to avoid an all-pairs comparison.

Rows are candidate duplicates if they share a store, product and day. A row with a suspect store id
is also searched under each candidate correction, and a row without a plausible day across all days.

Within each group, every subset of the six remaining columns is a blocking key, and a row is
compared with the best row in each of its blocks. The columns on which a duplicate and its original
agree define a block containing both, so the search returns a row that matches at least as well.

A family is the set of groups for one store and product. Its rows are shuffled once and blocked
within a single task. Families too large for one task have their blocks distributed instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tidyload.functions.hashing import row_hash
from tidyload.matching.family_blocks import pair_with_best_rows
from tidyload.operators.frames import add_pushdown_barrier, stack
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import Lookup, lookup_join, split_hot_keys
from tidyload.operators.sparse_lookup import flag_possible_matches, sparse_join
from tidyload.plans.feeds import AMOUNTS, SALES_SPEC, TEXT_COLUMNS, is_unbalanced
from tidyload.scratch import materialize

Scorer = Callable[[DataFrame], DataFrame]

_COMPARISON_COLUMNS = ("store_location", "product_category", *AMOUNTS)

# A comparison pattern counts conflicting, mistyped, reformatted and missing values: 0, 1 or more.
_N_COMPARISON_LEVELS = 3
N_COMPARISON_PATTERNS = _N_COMPARISON_LEVELS**4

# A store id can only be a typo of an id at least this many times as frequent in the same town.
_TYPO_FREQUENCY_RATIO = 10


def find_store_id_candidates(df: DataFrame) -> DataFrame:
    """Return candidate corrections (``other_stores``) for each suspect ``store`` in a ``town``.

    Two ids are similar if deleting at most one character from each makes them equal. Candidates
    are sorted by descending frequency.
    """
    store, pos = col("store"), col("at")
    deletion_variant = concat(F.left(store, pos), substr(store, pos + 2))
    variants = materialize(
        value_counts(df, "town", "store")
        .dropna()
        .withColumn("at", explode(sequence(lit(0), length(store))))
        .select(
            "town",
            "store",
            "n_rows",
            xxhash64("town", deletion_variant).alias("variant"),
        )
    )
    frequent_variants = variants.filter(col("n_rows") >= _TYPO_FREQUENCY_RATIO).select(
        "variant", struct("n_rows", "store").alias("other")
    )
    return (
        lookup_join(variants, frequent_variants, ["variant"], "inner")
        .filter(col("other.n_rows") >= _TYPO_FREQUENCY_RATIO * col("n_rows"))
        .groupBy("town", "store")
        .agg(sort_array(collect_set("other"), asc=False)["store"].alias("other_stores"))
    )


def find_best_matches(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each ``node`` with its closest less corrupted ``peer`` and their comparison pattern.

    ``df`` holds sales with ``node``, ``store``, ``other_stores``, ``product`` and ``day``.
    ``scorer`` takes sales with a ``row_id`` and returns the ``anomaly_score`` of anomalous rows.
    """
    members, hot_members = split_hot_keys(
        _filter_matchable_members(df, scorer), ["family"]
    )
    pairs = _compare_within_tasks(members)
    if hot_members is not None:
        pairs = pairs.unionByName(_compare_across_tasks(hot_members))

    row, candidate = col("row"), col("sale")
    has_distinct_price = row["is_balanced"]
    for name in ("discount", "sp"):
        has_distinct_price &= row["spellings"][name] != candidate["spellings"][name]
    comparison = struct(
        _encode_comparison_pattern(row, candidate).alias("kind"),
        candidate["damage"],
        "node",
    )
    return (
        pairs.filter(~coalesce(has_distinct_price, lit(False)))
        .select("copy", comparison.alias("comparison"))
        .groupBy("copy")
        .agg(F.min("comparison").alias("closest"))
        .select(
            col("copy").alias("node"), "closest.kind", col("closest.node").alias("peer")
        )
    )


def _filter_matchable_members(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each row once per ``family`` in which it could be on either side of a match.

    A match requires another row with the same day, or an undated row. The filter is approximate
    and allows a few false positives.
    """
    candidate_stores = array_prepend(coalesce("other_stores", array()), col("store"))
    family_key = row_hash(
        "read_as", "product", coalesce(least(*AMOUNTS) < 0, lit(False))
    )
    exploded = df.withColumn("read_as", explode(candidate_stores)).select(
        "node",
        *SALES_SPEC.names,
        family_key.alias("family"),
        isnotnull("day").alias("is_dated"),
        isnotnull("other_stores").alias("is_suspect"),
        coalesce(col("read_as") == col("store"), lit(False)).alias("is_own_group"),
    )
    flagged = exploded.withColumn("family_day", _hash_family_and_date())
    matchable_groups = {
        "family_day": value_counts(flagged.filter("is_dated"), "family_day").filter(
            "n_rows > 1"
        ),
        "family": value_counts(flagged.filter("NOT is_dated"), "family"),
    }
    for key, groups in matchable_groups.items():
        groups = materialize(groups.select(key))
        flagged = flag_possible_matches(flagged, groups, [key], f"in_{key}")
    members = materialize(
        flagged.filter("in_family_day OR in_family").select(*exploded.columns)
    )
    anomalies = scorer(
        _deduplicate_members(members).withColumnRenamed("node", "row_id")
    )
    scores = Lookup(
        anomalies.select(col("row_id").alias("node"), "anomaly_score"), ["node"]
    )
    scored = sparse_join(members, scores)
    return scored.withColumn("damage", _corruption_score()).drop(
        "anomaly_score", "is_suspect"
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate by ``node``. Only rows with a suspect store id can be in multiple families."""
    suspect = members.filter("is_suspect").dropDuplicates(["node"])
    return (
        members.filter("NOT is_suspect")
        .unionByName(suspect)
        .select("node", *SALES_SPEC.names)
    )


def _compare_within_tasks(members: DataFrame) -> DataFrame:
    """Pair each record (``copy``, ``row``) with candidates (``node``, ``sale``) in its partition."""
    partitioned = members.repartition("family").sortWithinPartitions("family")
    enriched = partitioned.withColumns(
        {"family_day": _hash_family_and_date(), "sale": _build_sale_struct()}
    )
    hash_cols = _hash_comparison_columns()
    hashed = add_pushdown_barrier(
        enriched.drop(*SALES_SPEC.names), ["sale"]
    ).withColumns(hash_cols)
    return pair_with_best_rows(hashed, list(hash_cols))


def _compare_across_tasks(members: DataFrame) -> DataFrame:
    """Build pairs like ``_compare_within_tasks``, using joins to handle families of any size."""
    is_dated = col("is_dated")
    groups = [
        {"group": when(is_dated, _hash_family_and_date()), "seeks": is_dated},
        {"group": col("family"), "seeks": ~is_dated},
    ]
    grouped = stack(
        members.withColumn("sale", _build_sale_struct()),
        groups,
        ["node", "is_own_group", "sale"],
    )
    members = materialize(grouped.filter(isnotnull("group")))
    sales_lookup = Lookup(
        members.select("node", "sale").dropDuplicates(["node"]), ["node"]
    )
    pairs = sales_lookup.join(materialize(_generate_candidates(members)), "inner")
    renamed = pairs.withColumnsRenamed({"node": "copy", "sale": "row"})
    return sales_lookup.join(renamed.withColumnRenamed("peer", "node"), "inner")


def _generate_candidates(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the best ``peer`` in each of its blocks, if that is less corrupted.

    Columns that are constant within a group cannot split it, so they are not used as blocking keys.
    """
    hash_cols = _hash_comparison_columns()
    members = members.withColumns({**hash_cols, "damage": col("sale.damage")}).drop(
        "sale"
    )
    varying_mask = sum(
        (F.min(h) != F.max(h)).cast("int") * 2**bit for bit, h in enumerate(hash_cols)
    )
    splittable_groups = (
        members.groupBy("group")
        .agg(when(F.count("*") > 2, varying_mask).alias("varying"))
        .filter(col("varying") > 0)
    )
    subset = col("subset")
    varying_mask = coalesce("varying", lit(0))
    key_cols = [
        when(subset.bitwiseAND(2**bit) > 0, col(h)) for bit, h in enumerate(hash_cols)
    ]
    blocks = (
        lookup_join(
            add_pushdown_barrier(members, list(hash_cols)), splittable_groups, ["group"]
        )
        .withColumn("subset", explode(sequence(lit(0), varying_mask)))
        .filter(subset.bitwiseAND(varying_mask) == subset)
        .withColumn("block", xxhash64("group", subset, *key_cols))
        .select("block", "node", "damage", "seeks", "is_own_group")
    )
    candidate_corruption = when(col("is_own_group"), col("damage"))
    best_rows = (
        blocks.groupBy("block")
        .agg(
            min_by("node", candidate_corruption).alias("peer"),
            F.min(candidate_corruption).alias("least_damage"),
            F.max(when(col("seeks"), col("damage"))).alias("most_damage"),
        )
        .filter(col("least_damage") < col("most_damage"))
    )
    pairs = lookup_join(blocks.filter("seeks"), best_rows, ["block"], "inner")
    return (
        pairs.filter(col("least_damage") < col("damage"))
        .select("node", "peer")
        .distinct()
    )


def _hash_family_and_date() -> Column:
    return row_hash("family", "date")


def _build_sale_struct() -> Column:
    """Build a struct of the fields needed to compare two rows."""
    normalized = struct(
        *[
            _normalize_for_comparison(name).alias(name)
            for name in (*TEXT_COLUMNS, *AMOUNTS)
        ]
    )
    is_balanced = (~is_unbalanced()).alias("is_balanced")
    return struct(
        *SALES_SPEC.names, normalized.alias("spellings"), is_balanced, "damage"
    )


def _hash_comparison_columns() -> dict[str, Column]:
    return {
        f"_{name}": row_hash(col(f"sale.spellings.{name}"), seed=seed)
        for seed, name in enumerate(_COMPARISON_COLUMNS)
    }


def _corruption_score() -> Column:
    """Pack suspect store, missing day, null count, anomaly score and row hash into one sort key."""
    digits_and_bases = [
        (col("is_suspect"), 2),
        (~col("is_dated"), 2),
        (sum(isnull(name).cast("int") for name in SALES_SPEC.names), 2**4),
        (least(coalesce("anomaly_score", lit(0.0)) * 1000, lit(2**19 - 1)), 2**19),
        (pmod(row_hash(*SALES_SPEC.names), lit(2**38)), 2**38),
    ]
    score = lit(0)
    for digit, base in digits_and_bases:
        score = score * base + digit.cast("long")
    return score


def _normalize_for_comparison(name: str) -> Column:
    """Lowercase a text column, or reduce an amount to its digits without sign or decimal point."""
    if name in TEXT_COLUMNS:
        return lower(name)
    scientific = format_string("%.11e", name)
    return when(isnotnull(name), regexp_replace(scientific, r"0*e.*|\D", ""))


def _encode_comparison_pattern(left: Column, right: Column) -> Column:
    """Encode the differences between two rows as an integer, where lower means a closer match."""
    conflicting = []
    mistyped = []
    reformatted = []
    missing = []
    for name in (*TEXT_COLUMNS, *AMOUNTS):
        max_distance = 2 if name in TEXT_COLUMNS else 1
        distance = levenshtein(
            left["spellings"][name], right["spellings"][name], max_distance
        )
        differs = left[name] != right[name]
        conflicting.append(differs & (distance < 0))
        mistyped.append(differs & (distance > 0))
        reformatted.append(differs & (distance == 0))
        missing.append(left[name].isNull() != right[name].isNull())
    pattern = lit(0)
    for flags in (conflicting, mistyped, reformatted, missing):
        count = sum(when(flag, 1).otherwise(0) for flag in flags)
        pattern = pattern * _N_COMPARISON_LEVELS + least(
            count, lit(_N_COMPARISON_LEVELS - 1)
        )
    return pattern

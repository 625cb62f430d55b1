"""Link similar sets that share a bucket, avoiding an all-pairs comparison within each bucket.

Each bucket member is first compared with a single pivot, which resolves a group of near duplicates
in a linear number of comparisons. Buckets that still span multiple components are resolved exactly
by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):
two similar sets must share one of their rarest shingles, which prunes sets that only share a
common passage. Pairs already in the same component are skipped.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    max_by,
    row_number,
    struct,
)

from tidyload.llm.columns import hash_fraction
from tidyload.llm.sketches import PARITY_WORDS, Similarity
from tidyload.operators.components import connected_components
from tidyload.operators.lookup import Lookup, lookup_join, salted_join
from tidyload.scratch import materialize, materialize_with_metrics

_PIVOT_GROWTH = 16


def assign_bucket_pivots(memberships: DataFrame) -> DataFrame:
    """Return each non-pivot ``node`` with its ``bucket`` and that bucket's pivot as ``peer``.

    The pivot is the member with the most bucket collisions, usually the group's original document.
    """
    bucket_sizes = memberships.groupBy("bucket").count().filter(col("count") > 1)
    collisions = materialize(
        lookup_join(memberships, bucket_sizes, ["bucket"], "inner").select(
            "bucket",
            "node",
            F.sum("count").over(Window.partitionBy("node")).alias("company"),
        )
    )
    pivot = max_by("node", struct("company", "node"))
    pivots = collisions.groupBy("bucket").agg(pivot.alias("peer"))
    members = lookup_join(collisions.drop("company"), pivots, ["bucket"], "inner")
    return materialize(members.filter(col("node") != col("peer")))


def find_similarity_components(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node it is connected to.

    ``members`` is the output of ``assign_bucket_pivots``, and ``sets`` must contain the
    ``build_shingle_set`` result for each of its nodes.
    """
    pairs = members.select("node", "peer").distinct()
    components = _find_non_root_nodes(_verified(pairs, sets, similarity))

    unresolved_buckets = (
        _with_components(members, components)
        .groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("is_divided"))
        .filter("is_divided")
    )
    unresolved_members = salted_join(
        members, unresolved_buckets, ["bucket"], "left_semi"
    )
    unresolved_nodes = Lookup(
        unresolved_members.select("node").distinct(), ["node"], n_nodes=count("*")
    )
    if not unresolved_nodes.measures["n_nodes"]:
        return components
    sets = materialize(unresolved_nodes.join(sets, "left_semi"))
    return _link_iteratively(
        _build_prefix_index(sets, similarity), sets, components, similarity
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep pairs whose full sets meet the similarity threshold. ``peer`` may be heavily skewed."""
    peer_sets = sets.select(
        col("node").alias("peer"), col("shingles").alias("peer_shingles")
    )
    joined = salted_join(pairs, peer_sets, ["peer"], "inner").join(sets, "node")
    overlap = F.size(array_intersect("shingles", "peer_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("peer_shingles")
    numerator, denominator = similarity.ratio
    return joined.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    ).select(pairs.columns)


def _find_non_root_nodes(edges: DataFrame) -> DataFrame:
    return connected_components(edges).filter(col("node") != col("component"))


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge along ``edges`` between components, a much smaller graph than the one between nodes."""
    remapping = _find_non_root_nodes(edges)
    remapped = lookup_join(
        components, remapping.toDF("component", "merged"), ["component"]
    )
    return materialize(
        remapping.union(remapped.select("node", coalesce("merged", "component")))
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = members.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each set's rarest shingles. Any similar set must contain at least one of them.

    If ``shingle`` is the rarest one two sets share, their overlap is limited to it and the more
    frequent shingles. ``reach`` is the largest peer ``size`` for which that meets the threshold.
    """
    size = F.size("shingles").cast("long").alias("size")
    occurrences = sets.select("node", size, "shingles").select(
        "node", "size", explode("shingles").alias("shingle")
    )
    counts = materialize(
        occurrences.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    numerator, denominator = similarity.ratio
    max_peer_size = floor(
        col("at_most_common") * (numerator + denominator) / numerator
    ) - col("size")
    return materialize(
        salted_join(occurrences, counts, ["shingle"], "inner")
        .withColumn("at_most_common", max_overlap)
        .filter(col("at_most_common") * denominator >= col("size") * numerator)
        .select("shingle", "node", "size", max_peer_size.alias("reach"))
        .join(sets.select("node", "parity"), "node")
    )


def _link_iteratively(
    prefixes: DataFrame, sets: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare growing batches of pivots with each shingle's other postings until none remain.

    Large components that belong together are merged by the first few pivots, so their remaining
    members never need to be compared.
    """
    for iteration in itertools.count(1):
        postings, metrics = materialize_with_metrics(
            _choose_pivots(
                _with_components(prefixes, components), _PIVOT_GROWTH**iteration
            ),
            n_pivots=count_if("is_pivot"),
            n_waiting=count_if(col("is_outsider") & ~col("is_pivot")),
        )
        if metrics["n_pivots"]:
            pairs = materialize(_generate_candidate_pairs(postings, similarity))
            if not pairs.isEmpty():
                edges = _verified(pairs, sets, similarity).select(
                    "component", "peer_component"
                )
                components = _merge_components(components, edges.toDF("node", "peer"))
        if not metrics["n_waiting"]:
            return components
        prefixes = postings.filter(~col("is_pivot")).select(prefixes.columns)


def _choose_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Keep postings that could yield a new edge and sample about ``n_pivots`` pivots per shingle.

    Every missing edge has an endpoint outside the largest component, so only nodes outside it are
    sampled.
    """
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("n"), *size_bounds)
        .groupBy("shingle")
        .agg(
            max_by("component", struct("n", "component")).alias("largest"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            *size_bounds,
        )
        .filter((col("n_outsiders") > 0) & (col("size") <= col("reach")))
        .withColumnsRenamed({"size": "least_size", "reach": "greatest_reach"})
    )
    is_outside_largest = col("component") != col("largest")
    is_sampled = hash_fraction("node") * col("n_outsiders") < n_pivots
    return (
        lookup_join(postings, shingle_stats, ["shingle"], "inner")
        .filter(
            (col("least_size") <= col("reach")) & (col("size") <= col("greatest_reach"))
        )
        .withColumns(
            {
                "is_outsider": is_outside_largest,
                "is_pivot": is_outside_largest & is_sampled,
            }
        )
        .select(*postings.columns, "is_outsider", "is_pivot")
    )


def _generate_candidate_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each pivot with postings in other components that pass the size and parity filters."""
    pivots = postings.filter("is_pivot").select(
        "shingle",
        col("node").alias("peer"),
        *[
            col(name).alias(f"peer_{name}")
            for name in ("component", "size", "reach", "parity")
        ],
    )
    parity = col("parity")
    peer_parity = col("peer_parity")
    hamming_distance = sum(
        bit_count(parity[i].bitwiseXOR(peer_parity[i])) for i in range(PARITY_WORDS)
    )
    numerator, denominator = similarity.ratio
    total_size = col("size") + col("peer_size")
    return (
        salted_join(postings, pivots, ["shingle"], "inner")
        .filter(col("component") != col("peer_component"))
        .filter(~col("is_pivot") | (col("node") < col("peer")))
        .filter((col("size") <= col("peer_reach")) & (col("peer_size") <= col("reach")))
        .filter(
            hamming_distance.cast("long") * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
        .select("node", "peer", "component", "peer_component")
        .distinct()
    )

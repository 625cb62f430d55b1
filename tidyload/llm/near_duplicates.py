"""Detect and remove exact and near-duplicate documents.

Texts are split into words on ASCII whitespace, with A to Z lowercased. Each text is represented by
its set of shingles, or by its full word sequence if it is shorter than one shingle. Two documents
are linked if their Jaccard similarity meets the threshold, and each connected component is a group.

The first scan sketches every text. Identical sets collapse into one node, so exact duplicates need
no comparisons. A second scan builds full shingle sets only for nodes that share a bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tidyload.functions.hashing import fingerprint
from tidyload.llm.columns import restore_columns, stash_columns, with_struct_fields
from tidyload.llm.linking import assign_bucket_pivots, find_similarity_components
from tidyload.llm.sketches import Similarity, summarize_shingle_set, build_shingle_set
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.scratch import materialize, materialize_result


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's group, and is null only if all its ids are null.
    ``kept`` is true if it equals the row's id. Null texts and texts without words are never linked.
    Rows are compared by text even if ids repeat. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to exactly one row per group, choosing the smallest id and keeping all columns.

    Rows without words belong to no group and are all kept. Ties between rows with the same id and
    text are broken arbitrarily.
    """
    duplicate_keys = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy("row_key")
        .agg(bool_and("leads").alias("all_stay"), bool_or("leads").alias("one_stays"))
        .filter(~col("all_stay"))
    )
    duplicate_lookup = Lookup(
        duplicate_keys, ["row_key"], n_repeated=count_if("one_stays")
    )
    flagged = duplicate_lookup.join(
        stash_columns(docs, row_key=fingerprint("doc_id", "text"))
    )
    deduplicated = flagged.filter(col("one_stays").isNull())
    if duplicate_lookup.measures["n_repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("one_stays").dropDuplicates(["row_key"])
        )
    return restore_columns(deduplicated, docs)


def _assign_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize a narrow row per document. ``leads`` flags each group's single representative."""
    texts = docs.select(
        "doc_id", "text", fingerprint("doc_id", "text").alias("row_key")
    )

    def build_groups() -> DataFrame:
        sketches = _sketch_rows(texts, similarity)
        nodes = sketches.filter(col("node") == col("row_no"))
        members = assign_bucket_pivots(
            nodes.select("node", explode("buckets").alias("bucket"))
        )
        sets = _build_candidate_sets(texts, nodes, members, similarity)
        return _with_representatives(
            sketches.drop("buckets"),
            find_similarity_components(members, sets, similarity),
        )

    return materialize_result(docs.sparkSession, build_groups)


def _sketch_rows(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Sketch and number the rows. ``node`` is the smallest ``row_no`` with the same shingle set."""
    sketches = with_struct_fields(
        texts, summarize_shingle_set("text", similarity)
    ).drop("text")
    numbered = materialize(sketches.withColumn("row_no", monotonically_increasing_id()))
    set_key = ["set_high", "set_low"]
    duplicate_sets = (
        numbered.filter(col("n_shingles") > 0)
        .groupBy(*set_key)
        .agg(F.min("row_no").alias("node"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .drop("n_rows")
    )
    joined = lookup_join(numbered, duplicate_sets, set_key).drop(*set_key)
    return joined.withColumn("node", coalesce("node", "row_no"))


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    candidates = members.select(explode(array("node", "peer")).alias("node")).distinct()
    row_keys = nodes.select("row_key", "node").join(candidates, "node", "left_semi")
    candidate_texts = lookup_join(texts, row_keys, ["row_key"], "inner").dropDuplicates(
        ["node"]
    )
    sets = with_struct_fields(
        candidate_texts.select("node", "text"), build_shingle_set("text", similarity)
    )
    return materialize(sets.drop("text"))


def _with_representatives(df: DataFrame, components: DataFrame) -> DataFrame:
    df = lookup_join(df, components, ["node"])
    df = df.withColumn("component", coalesce("component", "node"))
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", "row_key", "row_no"
    )
    representatives = (
        df.groupBy("component")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    return lookup_join(df, representatives, ["component"]).select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (coalesce("leader.row_no", "row_no") == col("row_no")).alias("leads"),
    )

"""Fuzzy matching of spelling variants in locations, product ids and store ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    when,
)

from tidyload.functions.text import normalize_code
from tidyload.operators.components import connected_components
from tidyload.operators.frequencies import most_frequent, value_counts
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.operators.one_edit import find_one_edit_links
from tidyload.scratch import materialize


def cluster_locations(sales: DataFrame) -> DataFrame:
    """Return each location with its ``n_rows``, ``canonical_location`` and ``cluster_size``.

    Locations are linked if they differ by at most one character, ignoring case.
    """
    spellings = _assign_node_ids(value_counts(sales, "store_location").dropna())
    lowercased = spellings.select("node", lower("store_location").alias("folded"))
    lookup = Lookup(
        lowercased.groupBy("folded").agg(F.min("node").alias("peer")), ["folded"]
    )
    case_variant_links = lookup.join(lowercased, "inner").drop("folded")
    links = case_variant_links.unionByName(
        find_one_edit_links(lookup.table, "peer", "folded")
    )
    return _assign_canonical_names(
        spellings, links, "store_location", "canonical_location"
    )


def cluster_product_ids(sales: DataFrame) -> DataFrame:
    """Return each product id with its ``n_rows``, ``canonical_id`` and ``cluster_size``.

    Ids are linked if they differ by one digit and were sold at the same list and cost price.
    """
    price_counts = materialize(value_counts(sales, "product_id", "mrp", "cp"))
    ids = _assign_node_ids(
        price_counts.groupBy("product_id").agg(F.sum("n_rows").alias("n_rows"))
    )
    prices = lookup_join(
        price_counts.dropna(), ids.select("product_id", "node"), ["product_id"], "inner"
    )
    links = find_one_edit_links(prices, "node", "product_id", within=["mrp", "cp"])
    return _assign_canonical_names(ids, links, "product_id", "canonical_id")


def match_store_ids(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each unlisted store id with its ``n_rows`` and matching ``listed_store_id``.

    Ids match on their ASCII letters and digits, ignoring case. No match or multiple matches
    give null.
    """
    code = normalize_code(col("store_id")).alias("code")
    min_id = F.min("store_id")
    max_id = F.max("store_id")
    listed = stores.groupBy(code).agg(
        when(min_id == max_id, min_id).alias("listed_store_id")
    )
    # Materialize to avoid skew: Spark would otherwise push the join below the aggregation and
    # send all rows of a high-volume store to one task.
    store_counts = materialize(value_counts(sales, "store_id"))
    unlisted = store_counts.join(stores, "store_id", "left_anti").select("*", code)
    return lookup_join(unlisted, listed.filter(col("code") != ""), ["code"]).drop(
        "code"
    )


def _assign_node_ids(spellings: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and materialize so that the ids stay stable across actions."""
    return materialize(spellings.withColumn("node", monotonically_increasing_id()))


def _assign_canonical_names(
    spellings: DataFrame, links: DataFrame, value_col: str, canonical_col: str
) -> DataFrame:
    """Label each cluster with its most frequent spelling. Unlinked spellings are singletons."""
    members = spellings.join(connected_components(links), "node", "left")
    clusters = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(
            most_frequent(value_col).alias(canonical_col),
            count("*").alias("cluster_size"),
        )
    )
    return lookup_join(members, clusters, ["component"]).select(
        value_col,
        "n_rows",
        coalesce(canonical_col, value_col).alias(canonical_col),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )

"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes takes about log n iterations, compared with n for label propagation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from tidyload.operators.frames import stack
from tidyload.operators.lookup import Lookup
from tidyload.scratch import materialize, materialize_result, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    Edges (``node``, ``peer``) are undirected, and self-loops are ignored. Each iteration's tables
    are released as soon as the next iteration is materialized.
    """
    node, peer = col("node"), col("peer")
    edges = input_edges.filter(node != peer).select(
        greatest(node, peer).alias("node"), least(node, peer).alias("peer")
    )
    edges = materialize(edges.distinct())
    while (neighbourhoods := _build_neighbourhoods(edges)).measures["unsettled"]:
        edges = _run_star_iteration(edges, neighbourhoods)
    release(edges)
    return neighbourhoods.table.select(
        peer.alias("node"), col("least").alias("component")
    )


def _run_star_iteration(edges: DataFrame, neighbourhoods: Lookup) -> DataFrame:
    next_edges = materialize_result(
        edges.sparkSession,
        lambda: _small_star(_large_star(edges, neighbourhoods)).distinct(),
    )
    release(edges, neighbourhoods.table)
    return next_edges


def _build_neighbourhoods(edges: DataFrame) -> Lookup:
    """Return the minimum (``least``) of each node and its neighbours, keyed by ``peer``.

    The graph has converged to stars when each node is that minimum or has a single neighbour.
    """
    node, peer = col("node"), col("peer")
    symmetric_edges = stack(
        edges, [{"node": node, "peer": peer}, {"node": peer, "peer": node}]
    )
    summary_df = symmetric_edges.groupBy("peer").agg(
        least(F.min(node), peer).alias("least"), count("*").alias("degree")
    )
    is_unconverged = (col("least") != peer) & (col("degree") > 1)
    return Lookup(summary_df, ["peer"], unsettled=count_if(is_unconverged))


def _large_star(edges: DataFrame, neighbourhoods: Lookup) -> DataFrame:
    """Connect each edge's larger endpoint to the minimum of the smaller one's neighbourhood."""
    return neighbourhoods.join(edges, "inner").select(
        "node", col("least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_peers_df = edges.groupBy("node").agg(F.min("peer").alias("least"))
    source_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    joined_df = Lookup(min_peers_df, ["node"]).join(edges, "inner")
    return joined_df.select(source_node.alias("node"), col("least").alias("peer"))

"""Link strings at Levenshtein distance 1 without pairwise comparison.

Two distinct strings are one edit apart if and only if they share the prefix and suffix around a gap
of at most one character. Each gap's prefix and suffix are hashed into a blocking key
(``surroundings``), and every node in a block is linked to the block's smallest node. Cost scales
with the number of characters, not pairs, and a block has at most one string per possible character.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    substr,
)

from tidyload.functions.hashing import fingerprint
from tidyload.operators.frequencies import value_counts
from tidyload.operators.sparse_lookup import flag_possible_matches
from tidyload.scratch import materialize


def find_one_edit_links(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return edges (``node``, ``peer``) with the same connected components as all one-edit pairs.

    Strings are only linked inside a ``within`` group, and must be unique in that group.
    """
    length = F.length(text_col)
    # Each row explodes into many, so repartition across all cores first, even for small inputs.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    gaps_df = materialize(df.repartition(n_cores, text_col, *within)).select(
        col(node_col).alias("node"),
        fingerprint(*within).alias("surroundings"),
        col(text_col).alias("filling"),
        explode(array_remove(array(length, length + 1), 0)).alias("width"),
    )
    # Splitting an n-character gap to width sqrt(n) first cuts the hashing cost from n^2 to n^1.5.
    gaps_df = _split_gaps(
        _drop_unshared_gaps(_split_gaps(gaps_df, exponent=0.5)), exponent=0
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    edges_df = gaps_df.select("node", "surroundings.*").select(
        "node", min_node.alias("peer")
    )
    return edges_df.filter(col("node") != col("peer"))


def _drop_unshared_gaps(gaps_df: DataFrame) -> DataFrame:
    """Prune most gaps with a unique blocking key, since none of their sub-gaps can match."""
    keyed_df = gaps_df.withColumn("key", col("surroundings.high"))
    shared_keys_df = materialize(
        value_counts(keyed_df, "key").filter(col("n_rows") > 1).select("key")
    )
    flagged_df = flag_possible_matches(
        keyed_df, shared_keys_df, ["key"], "may_be_shared"
    )
    return flagged_df.filter("may_be_shared").select(*gaps_df.columns)


def _split_gaps(gaps_df: DataFrame, exponent: float) -> DataFrame:
    """Split each gap into sub-gaps of ``width ** exponent``, hashing the rest into the blocking key.

    ``width`` refers to the longer string of a pair, so ``filling`` may be one character shorter.
    """
    width = col("width")
    gap_text = col("filling")
    start = col("start")
    step = ceil(F.pow(width, exponent)).cast("int")
    new_width = least(step, width - start)
    suffix_len = width - start - new_width
    prefix = left(gap_text, start)
    suffix = right(gap_text, suffix_len)
    return gaps_df.withColumn(
        "start", explode(sequence(lit(0), width - 1, step))
    ).select(
        "node",
        fingerprint("surroundings", width, start, prefix, suffix).alias("surroundings"),
        substr(gap_text, start + 1, F.length(gap_text) - start - suffix_len).alias(
            "filling"
        ),
        new_width.alias("width"),
    )

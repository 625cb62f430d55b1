"""Unsupervised anomaly scoring for sales, without hand-written rules.

A feature is a value conditioned on a context, such as the location given the store. Its score is
based on the log frequency ratio between the context's mode and this value, so it is zero for common
values and small in contexts with few sales. A sale's anomaly score is the sum over its features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    try_divide,
)

from tidyload.functions.text import normalize_code, value_pattern
from tidyload.models.cells import log_bin, hash_cell
from tidyload.operators.frames import add_pushdown_barrier, null_bitmask
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import Lookup, lookup_join
from tidyload.operators.ordering import add_running_total
from tidyload.operators.sparse_lookup import sparse_join
from tidyload.plans.feeds import SALES_SPEC, has_mixed_signs, is_unbalanced
from tidyload.scratch import materialize

# A value is only scored if its count is below this fraction of the highest count in its context.
_BASELINE_FRACTION = 0.25

# Scores are integer thousandths, so sums are order-independent and the ranking is deterministic.
_SCORE_SCALE = 1000


def score_sales(sales: DataFrame) -> DataFrame:
    """Add a unique ``row_id``, the ``anomaly_score`` and its top feature, ``main_reason``."""
    sales = materialize_with_ids(sales)
    return sparse_join(sales, Lookup(unusual_rows(sales), ["row_id"])).select(
        *sales.columns,
        coalesce("anomaly_score", lit(0.0)).alias("anomaly_score"),
        "main_reason",
    )


def materialize_with_ids(sales: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize so that the ids stay stable across actions."""
    return materialize(sales.withColumn("row_id", monotonically_increasing_id()))


def unusual_rows(sales: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return ``row_id``, ``anomaly_score`` and ``main_reason`` for each anomalous sale.

    If ``among`` is given, only those rows are scored. Frequencies always come from all ``sales``.
    """
    features = _build_features()
    observations = _build_observations(sales, list(features.values()))
    rare_cells = Lookup(_score_rare_cells(observations), ["cell"])
    if among is not None:
        observations = _build_observations(among, list(features.values()))
    feature_scores = sparse_join(observations.drop("context"), rare_cells, "inner")
    sort_key = col("surprise") * len(features) + col("aspect")
    return feature_scores.groupBy("row_id").agg(
        (F.sum("surprise") / _SCORE_SCALE).alias("anomaly_score"),
        get(lit(list(features)), max_by("aspect", sort_key)).alias("main_reason"),
    )


def rank_sales(scored: DataFrame) -> DataFrame:
    """Add a global ``anomaly_rank``, starting at 1 for the most anomalous sale."""
    df = scored.drop("row_id").withColumn("everything", lit(0))
    order_by = [desc("anomaly_score"), *SALES_SPEC.names]
    ranked = add_running_total(df, ["everything"], order_by, lit(1))
    return ranked.withColumnRenamed("running", "anomaly_rank").drop(
        "everything", "total"
    )


def _build_observations(
    sales: DataFrame, features: list[tuple[Column, list[Column]]]
) -> DataFrame:
    """Return ``row_id``, ``aspect``, ``context`` and ``cell`` for each non-null feature of a sale.

    Feature values are computed once before hashing, and the hashes are exploded as plain numbers.
    """
    columns, contexts, cells = {}, [], []
    for index, (value, context) in enumerate(features):
        feature_cols = {
            f"_value_{index}_{pos}": expr for pos, expr in enumerate([*context, value])
        }
        key_cols = [lit(index), *map(col, feature_cols)]
        columns |= feature_cols
        contexts.append(hash_cell(key_cols[:-1]))
        cells.append(hash_cell(key_cols))
    return (
        add_pushdown_barrier(
            sales.withColumns(columns).select("row_id", *columns), list(columns)
        )
        .select(
            "row_id", array(*contexts).alias("contexts"), array(*cells).alias("cells")
        )
        .select("row_id", "contexts", posexplode_outer("cells").alias("aspect", "cell"))
        .filter(isnotnull("cell"))
        .select("row_id", "aspect", get("contexts", "aspect").alias("context"), "cell")
    )


def _score_rare_cells(observations: DataFrame) -> DataFrame:
    counts = materialize(value_counts(observations, "context", "cell"))
    baselines = counts.groupBy("context").agg(
        (F.max("n_rows") * _BASELINE_FRACTION).alias("ordinary")
    )
    rarity = col("ordinary") / col("n_rows")
    return (
        lookup_join(counts, baselines.filter(col("ordinary") > 1), ["context"], "inner")
        .filter(rarity > 1)
        .select("cell", ceil(log(rarity) * _SCORE_SCALE).alias("surprise"))
    )


def _build_features() -> dict[str, tuple[Column, list[Column]]]:
    """Return the value and context columns of each feature.

    Features with a null value or context are skipped, so a missing value is only scored once.
    """
    store, product, mrp, cp = map(col, ["store_id", "product_id", "mrp", "cp"])
    return {
        "missing_values": (null_bitmask(SALES_SPEC.names), []),
        "store_id_shape": (value_pattern(store), []),
        "store_id_spelling": (store, [normalize_code(store)]),
        "location_for_store": (col("store_location"), [store]),
        "product_id_length": (length(product), []),
        "product_for_prices": (product, [mrp, cp]),
        "category_for_product": (col("product_category"), [product]),
        "price_for_product": (log_bin(F.abs(mrp), 0.5), [product]),
        "cost_ratio_for_product": (
            log_bin(F.abs(try_divide(cp, mrp)), 0.25),
            [product],
        ),
        "discount_rate": (floor(try_divide("discount", mrp) * 3), []),
        "amount_balance": (is_unbalanced(), []),
        "amount_signs": (has_mixed_signs(), []),
        "date": (col("date"), []),
    }

"""Probabilistic record linkage for corrupted resends, keeping the best version of each sale.

The feed has no transaction id, so two similar rows are either one sale sent twice or two distinct
sales that match by chance. The random match rate depends on the frequency of the store, product,
day and discount, while the resend rate does not. Expectation maximization (EM) uses this
difference to estimate both rates for each type of corruption, without labels.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expm1,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    percentile_approx,
    rint,
    try_divide,
    unix_date,
    when,
)

from tidyload.functions.text import normalize_code
from tidyload.matching.resend_search import (
    N_COMPARISON_PATTERNS,
    find_best_matches,
    find_store_id_candidates,
)
from tidyload.matching.spellings import cluster_product_ids
from tidyload.models.anomalies import materialize_with_ids, unusual_rows
from tidyload.models.cells import CellCounts, log_bin
from tidyload.operators.components import connected_components
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import Lookup
from tidyload.operators.sparse_lookup import sparse_join
from tidyload.plans.feeds import SALES_SPEC, is_unbalanced
from tidyload.scratch import materialize, materialize_result

# Rates are fitted per defect pattern: date (valid, null or outlier), amounts and store id.
_N_DEFECT_PATTERNS = 3 * 2 * 2

_PROBABILITY_BIN_WIDTH = 0.25
_EM_ITERATIONS = 200


def link_resends(sales: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Assign distinct, cleaned sales a ``sale_id`` shared by all versions of the same sale.

    ``link_probability`` is the probability that a row duplicates a less corrupted one. It is null
    for exactly one row per sale, the best version.
    """
    sales = materialize_with_ids(sales)

    def build_links() -> DataFrame:
        enriched = _describe(sales)
        matches = find_best_matches(enriched, partial(unusual_rows, sales))
        cases = _aggregate_cases(
            _estimate_random_match_probabilities(enriched, matches, sales.count())
        )
        links = cases.select(
            "node", "peer", _fit_match_probability(cases).alias("link_probability")
        )
        links = links.filter(col("link_probability") > threshold)
        linked = connected_components(links).join(links, "node", "left")
        return linked.select(
            col("node").alias("row_id"), "component", "link_probability"
        )

    linked = sparse_join(
        sales, Lookup(materialize_result(sales.sparkSession, build_links), ["row_id"])
    )
    sale_id = coalesce("component", "row_id").alias("sale_id")
    return linked.select(*SALES_SPEC.names, sale_id, "link_probability")


def select_best_versions(linked: DataFrame) -> DataFrame:
    """Keep each sale's least corrupted row, with ``n_versions`` and the lowest link probability."""
    is_best = isnull("link_probability")
    duplicate_stats = (
        linked.filter(~is_best)
        .groupBy("sale_id")
        .agg(
            count("*").alias("n_copies"),
            F.min("link_probability").alias("link_probability"),
        )
    )
    best = sparse_join(
        linked.filter(is_best).drop("link_probability"),
        Lookup(duplicate_stats, ["sale_id"]),
    )
    n_versions = (1 + coalesce("n_copies", lit(0))).alias("n_versions")
    return best.select(*SALES_SPEC.names, n_versions, "link_probability")


def _describe(sales: DataFrame) -> DataFrame:
    """Add the canonical ``product``, candidate ``store`` corrections and a plausible ``day``."""
    typos = materialize_result(
        sales.sparkSession,
        lambda: cluster_product_ids(sales).filter(
            col("product_id") != col("canonical_id")
        ),
    )
    store_keys = {
        "store": normalize_code(col("store_id")),
        "town": lower("store_location"),
    }
    store_lookup = Lookup(
        find_store_id_candidates(sales.withColumns(store_keys)), ["town", "store"]
    )
    product_lookup = Lookup(typos.select("product_id", "canonical_id"), ["product_id"])
    enriched = sparse_join(sales, product_lookup).select(
        *SALES_SPEC.names,
        col("row_id").alias("node"),
        coalesce("canonical_id", "product_id").alias("product"),
        _null_outlier_dates(sales).alias("day"),
    )
    return sparse_join(enriched.withColumns(store_keys), store_lookup)


def _null_outlier_dates(sales: DataFrame) -> Column:
    """Return the date, or null for extreme outliers, which indicate a clock error."""
    epoch_day = unix_date("date")
    q1, q3 = sales.agg(percentile_approx(epoch_day, [0.25, 0.75])).first()[0] or (0, 0)
    margin = 3 * (q3 - q1) + 365
    return when(epoch_day.between(q1 - margin, q3 + margin), col("date"))


def _estimate_random_match_probabilities(
    df: DataFrame, matches: DataFrame, n_rows: int
) -> DataFrame:
    """Return each row's defect pattern (``symptoms``) and random match probability (``chance``).

    Rows present in ``matches`` also have ``node``, ``peer`` and ``kind`` populated.
    """
    date_defect = when(isnull("date"), 1).when(isnull("day"), 2).otherwise(0)
    amount_defect = coalesce(is_unbalanced(), lit(True)).cast("int")
    defect_pattern = (date_defect * 2 + amount_defect) * 2 + isnotnull(
        "other_stores"
    ).cast("int")
    likeliest_store = coalesce(get("other_stores", 0), "store")
    discount_pct = rint(try_divide("discount", "mrp") * 100)
    grouping_sets = [[likeliest_store], [col("product")], [col("day")], [discount_pct]]
    counts = CellCounts(grouping_sets, df, n_rows)
    cells = counts.describe(
        df.withColumn("symptoms", defect_pattern), ["node", "symptoms"]
    )
    paired = sparse_join(cells, Lookup(matches, ["node"]))
    with_counts = counts.look_up(
        paired.withColumn("node", when(isnotnull("peer"), col("node")))
    )
    log_freqs = [coalesce(log(col(name) / n_rows), lit(0.0)) for name in counts.names]
    probability = -expm1(-(n_rows * exp(sum(log_freqs))))
    return with_counts.select(
        "node", "peer", "kind", "symptoms", probability.alias("chance")
    )


def _aggregate_cases(probabilities: DataFrame) -> DataFrame:
    """Materialize matched rows individually and unmatched rows as counts per probability bin."""
    probability_bin = greatest(
        log_bin(col("chance"), _PROBABILITY_BIN_WIDTH), lit(-200)
    )
    binned = probabilities.withColumns(
        {"band": probability_bin, "chance": when(isnotnull("peer"), col("chance"))}
    )
    return materialize(value_counts(binned, *binned.columns))


def _fit_match_probability(cases: DataFrame) -> Column:
    """Fit the model and return an expression for the probability that a case is a resend.

    Only counts per defect pattern, comparison pattern and probability bin are collected, so driver
    memory is bounded regardless of input size.
    """
    comparison_pattern = coalesce("kind", lit(-1))
    counts = sorted(
        cases.groupBy("symptoms", comparison_pattern, "band")
        .agg(F.sum("n_rows"))
        .collect()
    )
    rates = [
        _fit_rates([row[1:] for row in counts if row.symptoms == defect_pattern])
        for defect_pattern in range(_N_DEFECT_PATTERNS)
    ]
    rate_index = col("symptoms") * N_COMPARISON_PATTERNS + col("kind")
    resend_rate, random_rate = [get(lit(rate), rate_index) for rate in np.hstack(rates)]
    return try_divide(resend_rate, resend_rate + random_rate * col("chance"))


def _fit_rates(counts: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Use EM to fit each comparison pattern's frequency as ``resend_rate + random_rate * chance``.

    ``counts`` holds (pattern, probability bin, row count) tuples. Unmatched rows have pattern -1.
    """
    resend_rate, random_rate = np.zeros((2, N_COMPARISON_PATTERNS))
    if not counts:
        return resend_rate, random_rate
    patterns, bins, n_rows = np.array(counts).T
    probs = np.exp((bins + 0.5) * _PROBABILITY_BIN_WIDTH)
    total_rows = n_rows.sum()
    total_prob = n_rows @ probs
    patterns, probs, n_rows = [
        values[patterns >= 0] for values in (patterns, probs, n_rows)
    ]
    posterior = np.full(len(patterns), 0.5)
    for _ in range(_EM_ITERATIONS):
        resend_rate = (
            np.bincount(patterns, n_rows * posterior, N_COMPARISON_PATTERNS)
            / total_rows
        )
        random_rate = (
            np.bincount(patterns, n_rows * (1 - posterior), N_COMPARISON_PATTERNS)
            / total_prob
        )
        posterior = resend_rate[patterns] / (
            resend_rate[patterns] + random_rate[patterns] * probs
        )
    return resend_rate, random_rate

"""Detect wrong amounts that pass cleaning, using a classifier trained on audit labels.

Each row is encoded as a few binary features. Spark counts the labels per feature combination, and
those counts are sufficient statistics for logistic regression. There are at most 2^12 combinations
per fold, regardless of how many rows were audited.
"""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    rint,
    try_divide,
    when,
    zip_with,
)

from tidyload.functions.hashing import row_hash
from tidyload.functions.money import recover_money
from tidyload.operators.cleaner import repair
from tidyload.operators.frames import all_not_null
from tidyload.operators.lookup import lookup_join
from tidyload.plans.feeds import AMOUNTS, SALES_SPEC, has_mixed_signs, is_unbalanced
from tidyload.scratch import materialize

_N_FOLDS = 5
_RIDGE_PENALTY = 1.0
_NEWTON_ITERATIONS = 30

# Minimum rows per product or category for its median to be used as a reference value.
_MIN_PEERS = 3

# Matches an exponent or an abbreviation's period, which the money rule parses as part of the amount.
_MISPARSED_NOTATION_PATTERN = r"\d[eE][+-]?\d|\p{Alpha}\."


def score_rows(audited_df: DataFrame, row_id: str, label: str) -> DataFrame:
    """Return each raw row's ``row_id``, ``label`` and ``score``, the probability that it is wrong.

    Rows labelled 0 or 1 are used for training. Each fold is scored by a model whose weights and
    reference prices are fitted on the other folds. Duplicate rows are assigned to the same fold.
    """
    repaired_df = repair(
        audited_df,
        SALES_SPEC,
        keep=[row_id, label, _is_misparsed().alias("is_misread")],
    )
    folds_df = (
        materialize(repaired_df)
        .withColumn("model", explode(lit(list(range(_N_FOLDS)))))
        .withColumn(
            "is_training", pmod(row_hash(*SALES_SPEC.names), _N_FOLDS) != col("model")
        )
    )
    features = [
        when(condition, 1.0).otherwise(0.0) for condition in _build_features().values()
    ]
    features_df = _add_reference_prices(folds_df).withColumn(
        "features", array(lit(1.0), *features)
    )

    train_df = features_df.filter(col("is_training") & col(label).isin(0, 1))
    label_counts = (
        train_df.groupBy("model", "features")
        .agg(count("*").alias("n_rows"), F.sum(label).alias("n_wrong"))
        .collect()
    )
    weights = [
        _fit_logistic(
            sorted(row for row in label_counts if row.model == fold), 1 + len(features)
        )
        for fold in range(_N_FOLDS)
    ]
    terms = zip_with(
        "features", get(lit(weights), "model"), lambda x, weight: x * weight
    )
    log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    score = (1 / (1 + exp(-log_odds))).alias("score")
    return features_df.filter(~col("is_training")).select(row_id, label, score)


def area_under_roc(scored_df: DataFrame, label: str) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is missing.

    ``scored_df`` comes from ``score_rows``, which yields few enough distinct scores to collect.
    """
    label_col = col(label)
    counts_by_score = scored_df.groupBy("score").agg(
        count_if(label_col == 0), count_if(label_col == 1)
    )
    u_statistic = total_negative = total_positive = 0
    for _, n_negative, n_positive in sorted(counts_by_score.collect()):
        u_statistic += n_positive * (total_negative + n_negative / 2)
        total_negative += n_negative
        total_positive += n_positive
    return (
        u_statistic / (total_negative * total_positive)
        if total_negative and total_positive
        else None
    )


def _is_misparsed() -> Column:
    """Return whether the standard cleaning rule misparses the notation of any raw amount."""
    raw_amounts = [(col(name), SALES_SPEC[name]) for name in AMOUNTS]
    return reduce(
        or_,
        [
            (spec.apply(text) != recover_money(text))
            | (text.rlike(_MISPARSED_NOTATION_PATTERN) & (spec.apply(text) != 0))
            for text, spec in raw_amounts
        ],
    )


def _add_reference_prices(df: DataFrame) -> DataFrame:
    def reference_median(value: Column) -> Column:
        return when(count(value) >= _MIN_PEERS, percentile_approx(F.abs(value), 0.5))

    def compute_medians_by(key: str, **values: Column) -> DataFrame:
        medians = [
            reference_median(value).alias(name) for name, value in values.items()
        ]
        return (
            df.filter("is_training")
            .dropna(subset=key)
            .groupBy("model", key)
            .agg(*medians)
        )

    product_medians = compute_medians_by(
        "product_id", usual_mrp=col("mrp"), usual_cp=col("cp")
    )
    category_medians = compute_medians_by(
        "product_category", usual_ratio=try_divide("cp", "mrp")
    )
    enriched_df = lookup_join(df, product_medians, ["model", "product_id"])
    return lookup_join(enriched_df, category_medians, ["model", "product_category"])


def _build_features() -> dict[str, Column]:
    mrp, cp, discount, sp = map(col, AMOUNTS)
    price = F.abs(coalesce(mrp, sp + discount, sp))
    ratio = try_divide(F.abs(cp), price)
    discount_pct = try_divide(F.abs(coalesce(discount, mrp - sp)), price) * 100

    def deviates_from(value: Column, reference_col: str, tolerance: float) -> Column:
        return F.abs(try_divide(F.abs(value), reference_col) - 1) > tolerance

    return {
        "misread notation": col("is_misread"),
        "unbalanced": is_unbalanced(),
        "amount missing": ~all_not_null(AMOUNTS),
        "mixed signs": has_mixed_signs(),
        "implausible margin": ~ratio.between(0.2, 1.0),
        "over half off": discount_pct > 50,
        "no whole percent off": F.abs(discount_pct - rint(discount_pct)) / 100 * price
        > 0.01,
        "margin unlike its category": deviates_from(ratio, "usual_ratio", 0.15),
        "cost not the usual": deviates_from(cp, "usual_cp", 0.001),
        "cost far from the usual": deviates_from(cp, "usual_cp", 0.15),
        "price not the usual": deviates_from(price, "usual_mrp", 0.001),
        "price far from the usual": deviates_from(price, "usual_mrp", 0.25),
    }


def _fit_logistic(label_counts: list, n_features: int) -> list[float]:
    """Fit L2-regularized logistic regression to aggregated label counts using Newton's method."""
    features = np.array([row.features for row in label_counts]).reshape(-1, n_features)
    n_rows = np.array([row.n_rows for row in label_counts], dtype=float)
    n_positive = np.array([row.n_wrong for row in label_counts], dtype=float)
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_ITERATIONS):
        probs = 0.5 * (1 + np.tanh(features @ weights / 2))
        gradient = features.T @ (n_positive - n_rows * probs) - _RIDGE_PENALTY * weights
        hessian = (features.T * (n_rows * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(n_features), gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights.tolist()

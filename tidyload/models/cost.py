"""Estimate a sale's cost price from its list price, product and category."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    percentile_approx,
    try_divide,
    when,
)

from tidyload.models.cells import CELL_KEY, BackoffModel, explode_cells
from tidyload.operators.frequencies import exact_percentile, value_counts
from tidyload.operators.ordering import add_running_total
from tidyload.plans.feeds import AMOUNTS
from tidyload.scratch import materialize

# Minimum sales per cell, enough for the median to be robust to one mistyped cost.
_MIN_ROWS = 3

_POSITIVE_AND_FINITE = (sys.float_info.min, sys.float_info.max)


class CostModel:
    """Cost estimator using the median cost-to-list-price ratio of a group of similar sales.

    It uses the most specific group with enough sales: product and list price, then product, then
    category, then all sales. If no sale has a valid ratio, the estimate is zero.
    """

    def __init__(self, sales: DataFrame) -> None:
        sales = materialize(sales.select("product_id", "product_category", *AMOUNTS))
        self._sales = sales
        product = col("product_id")
        category = lower("product_category")
        views = [[product, col("mrp")], [product], [category], []]
        ratio = try_divide("cp", coalesce("mrp", col("sp") + col("discount")))
        ratios_df = sales.withColumn("ratio", ratio).filter(
            ratio.between(*_POSITIVE_AND_FINITE)
        )
        ratios_by_cell = explode_cells(ratios_df, views, "ratio").groupBy(*CELL_KEY)
        is_global_view = col("view") == len(views) - 1
        medians_df = ratios_by_cell.agg(
            percentile_approx("ratio", 0.5).alias("answer"), count("*").alias("n_rows")
        )
        cell_predictions = medians_df.filter(
            (col("n_rows") >= _MIN_ROWS) | is_global_view
        )
        self._last_resort = lit(None if sales.isEmpty() else 0.0)
        self._model = BackoffModel(views, cell_predictions)

    def predict(self, sales: DataFrame, row_id: str) -> DataFrame:
        """Return ``row_id``, actual ``cp`` and ``predicted_cp`` for each sale with ``mrp`` > 0."""
        ratios_df = self._model.answer(
            sales.filter(col("mrp") > 0), [row_id, "mrp", "cp"]
        )
        cost = coalesce(col("mrp") * col("answer"), self._last_resort)
        finite_cost = when(cost > sys.float_info.max, sys.float_info.max).otherwise(
            cost
        )
        return ratios_df.select(row_id, "cp", finite_cost.alias("predicted_cp"))

    def evaluate(
        self, predictions: DataFrame, sales: DataFrame
    ) -> dict[str, float | None]:
        """Return the median relative error of the ``model`` and of the ``baseline``.

        The baseline uses a single global ratio: the median over training rows where both prices
        are positive.
        """
        mrp, cp = col("mrp"), col("cp")
        has_positive_prices = (mrp > 0) & (cp > 0)
        baseline = mrp * lit(
            _exact_median(self._sales.filter(has_positive_prices), cp / mrp)
        )
        return {
            "model": _exact_median(
                predictions.filter(cp > 0), F.abs(col("predicted_cp") - cp) / cp
            ),
            "baseline": _exact_median(
                sales.filter(has_positive_prices), F.abs(baseline - cp) / cp
            ),
        }


def _exact_median(df: DataFrame, value: Column) -> float | None:
    """Compute the exact median without collecting the values into a single task."""
    counts_df = materialize(
        value_counts(df, lit("all").alias("group"), value.alias("value"))
    )
    cumulative_df = add_running_total(
        counts_df.dropna(), ["group"], ["value"], col("n_rows")
    )
    upper_median = F.min(when(2 * col("running") > col("total"), col("value")))
    return cumulative_df.agg(
        exact_percentile("value", 50) / 2 + upper_median / 2
    ).first()[0]

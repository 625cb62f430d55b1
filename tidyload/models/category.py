"""Predict a sale's product category from its four amount columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from tidyload.models.cells import CELL_KEY, BackoffModel, log_bin, explode_cells
from tidyload.operators.frequencies import most_frequent, value_counts
from tidyload.scratch import materialize

# Minimum support for a cell's majority class, so one mislabelled row cannot decide a prediction.
_MIN_ROWS = 2


class CategoryModel:
    """Histogram classifier that predicts the majority class of training sales with similar amounts.

    Categories differ in price level and, more sharply, in the ratio of cost to list price.
    """

    def __init__(self, sales: DataFrame) -> None:
        views = _build_feature_views()
        labelled_df = sales.filter(col("product_category").isNotNull())
        cells_df = explode_cells(labelled_df, views, "product_category")
        counts_by_cell = value_counts(cells_df, *cells_df.columns).groupBy(*CELL_KEY)
        is_global_view = col("view") == len(views) - 1
        cell_predictions = materialize(
            counts_by_cell.agg(
                most_frequent("product_category").alias("answer"),
                F.max("n_rows").alias("votes"),
            ).filter((col("votes") >= _MIN_ROWS) | is_global_view)
        )
        global_row = cell_predictions.filter(is_global_view).first()
        self.commonest_category = global_row.answer if global_row else None
        self._model = BackoffModel(views, cell_predictions)

    def predict(self, sales: DataFrame, row_id: str) -> DataFrame:
        """Return each sale's ``row_id``, actual ``product_category`` and ``predicted_category``."""
        predictions = self._model.answer(sales, [row_id, "product_category"])
        return predictions.withColumnRenamed("answer", "predicted_category")

    def evaluate(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the accuracy of the model and of always predicting the training majority class."""

        def accuracy(predicted: Column) -> Column:
            return avg((col("product_category") == predicted).cast("double"))

        metrics_df = predictions.agg(
            accuracy(col("predicted_category")).alias("model"),
            accuracy(lit(self.commonest_category)).alias("baseline"),
        )
        return metrics_df.first().asDict()


def _build_feature_views() -> list[list[Column]]:
    """Build the feature views, ordered from most to least specific.

    Signs are ignored because refunds have the same prices. A missing list price falls back to the
    selling price plus discount, then to the selling price alone.
    """
    list_price = F.abs("mrp")
    cost = F.abs("cp")
    gross_price = F.abs("sp") + F.abs("discount")
    price = coalesce(list_price, gross_price, F.abs("sp"))
    return [
        [list_price, cost],
        [log_bin(price, 0.25), log_bin(try_divide(cost, price), 0.02)],
        [log_bin(gross_price, 0.25), log_bin(try_divide(cost, gross_price), 0.02)],
        [log_bin(price, 0.5), log_bin(try_divide(cost, price), 0.06)],
        [log_bin(price, 0.1)],
        [log_bin(cost, 0.1)],
        [],
    ]

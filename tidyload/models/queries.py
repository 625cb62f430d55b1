"""Model jobs that run on a directory of tables and print their evaluation metrics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyload.models import anomalies, volume, wrong_amounts
from tidyload.models.category import CategoryModel
from tidyload.models.cost import CostModel
from tidyload.operators.cleaner import clean, repair
from tidyload.plans.feeds import SALES_SPEC, clean_export, daily_feed, raw_export
from tidyload.scratch import materialize
from tidyload.sources.parquet import read_table
from tidyload.task_sizes import limit_task_size

# The day after the full export ends.
FORECAST_START = date(2024, 3, 4)


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the export's amounts and predict a category for every feed row."""
    with limit_task_size(raw_export(spark, data_dir), daily_feed(spark, data_dir)):
        model = CategoryModel(clean_export(spark, data_dir))
        predictions = materialize(
            model.predict(_load_repaired_arrivals(spark, data_dir), "arrival_id")
        )
        _print_metrics("Category accuracy", model.evaluate(predictions))
    return predictions


def estimate_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the export and estimate the cost price of every feed row with a list price."""
    with limit_task_size(raw_export(spark, data_dir), daily_feed(spark, data_dir)):
        model = CostModel(clean_export(spark, data_dir))
        arrivals_df = _load_repaired_arrivals(spark, data_dir)
        predictions = materialize(model.predict(arrivals_df, "arrival_id"))
        _print_metrics(
            "Median relative error of cost", model.evaluate(predictions, arrivals_df)
        )
    return predictions


def forecast_feed_volume(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, n_days: int = 14
) -> DataFrame:
    """Forecast each store's daily sales count from the export and add the feed's actual counts."""
    forecast_df = volume.VolumeModel(clean_export(spark, data_dir), start).forecast(
        n_days
    )
    actual_sales = clean(daily_feed(spark, data_dir), SALES_SPEC)
    comparison_df = materialize(volume.add_actual_rows(forecast_df, actual_sales))
    _print_metrics(
        "Summed squared error of daily rows",
        volume.compute_squared_errors(comparison_df),
    )
    return comparison_df.select("store_id", "date", "actual_rows", "expected_rows")


def score_wrong_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold probability that each audited row has a wrong amount."""
    audited_df = read_table(spark, data_dir, "reviewed_transactions")
    scored_df = materialize(
        wrong_amounts.score_rows(audited_df, row_id="review_id", label="is_wrong")
    )
    _print_metrics(
        "Area under the ROC curve",
        {"model": wrong_amounts.area_under_roc(scored_df, "is_wrong")},
    )
    return scored_df


def row_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean sales by descending anomaly score, with the main reason for each score."""
    return anomalies.rank_sales(anomalies.score_sales(clean_export(spark, data_dir)))


def _load_repaired_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair(daily_feed(spark, data_dir), SALES_SPEC, keep=["arrival_id"])


def _print_metrics(title: str, metrics: Mapping[str, float | None]) -> None:
    formatted = [
        f"{name} {value:.6g}" for name, value in metrics.items() if value is not None
    ]
    print(f"{title}: {', '.join(formatted) or 'nothing to measure'}")

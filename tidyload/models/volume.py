"""Forecast the daily sales count of each store."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lit,
    when,
)

from tidyload.operators.frequencies import count_rows_where, value_counts
from tidyload.operators.lookup import Lookup
from tidyload.scratch import materialize

_BASELINE_DAYS = 28

# Age at which a sale's weight decays to one quarter. Weights keep decaying but never reach zero.
_QUARTER_WEIGHT_DAYS = 90

# Days below this fraction of typical daily sales are outliers and are downweighted proportionally.
_FULL_DAY_SHARE = 0.1
_TRIMMED_SHARE = 0.15

# A sale followed by a longer gap than this is treated as a clock error, not the store's opening.
_OUTLIER_GAP_DAYS = 365

# A store is considered closed after this many inactive days if this many sales were expected.
_CLOSED_AFTER_DAYS = 21
_CLOSED_AFTER_ROWS = 10


class VolumeModel:
    """Forecaster that multiplies a store's share of chain sales by the chain's weekday level.

    Both are estimated from all dated sales, weighted by recency. Trimmed means exclude holiday
    peaks and outlier dates from the weekday levels. Shares are computed over the days since each
    store opened, so new stores are not underestimated.
    """

    def __init__(self, sales: DataFrame, start: date) -> None:
        """Fit the model on the ``sales`` dated before ``start``, the first day to forecast."""
        self._start = start
        sales_with_age = sales.withColumn("age", datediff(lit(start), "date"))
        store_daily_df = materialize(
            value_counts(sales_with_age, "store_id", "age")
        ).filter(col("age") > 0)
        chain_lookup = Lookup(_aggregate_daily_chain_sales(store_daily_df), ["age"])
        sales_by_age = dict(chain_lookup.table.select("age", "chain_rows").collect())
        self._usual_by_weekday = _compute_weekday_levels(sales_by_age)
        self._stores = _compute_store_shares(chain_lookup.join(store_daily_df, "inner"))

    def forecast(self, n_days: int) -> DataFrame:
        """Return ``expected_rows`` per store and date, and the four-week mean ``baseline_rows``."""
        day_offset = col("ahead")
        weekday_level = get(lit(self._usual_by_weekday), day_offset % 7)
        horizon_df = self._stores.withColumn("ahead", explode(lit(list(range(n_days)))))
        return horizon_df.select(
            "store_id",
            date_add(lit(self._start), day_offset).alias("date"),
            (col("share") * weekday_level).alias("expected_rows"),
            "baseline_rows",
        )


def add_actual_rows(forecast_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``actual_rows``, the observed number of ``sales`` per store and date."""
    actuals_df = sales.groupBy("store_id", "date").agg(count("*").alias("actual_rows"))
    return forecast_df.join(actuals_df, ["store_id", "date"], "left").fillna(
        {"actual_rows": 0}
    )


def compute_squared_errors(comparison_df: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors of the forecast and of the baseline."""
    errors = [
        F.sum((col(column) - col("actual_rows")) ** 2).alias(name)
        for name, column in {
            "model": "expected_rows",
            "baseline": "baseline_rows",
        }.items()
    ]
    return comparison_df.agg(*errors).first().asDict()


def _recency_weight(age: Column | np.ndarray) -> Column | np.ndarray:
    return (1 + age / _QUARTER_WEIGHT_DAYS) ** -2


def _aggregate_daily_chain_sales(store_daily_df: DataFrame) -> DataFrame:
    """Return chain-wide sales per day, with cumulative totals from that day onward.

    The unpartitioned window is safe because it holds only one row per calendar day.
    """
    chain_daily_df = store_daily_df.groupBy("age").agg(
        F.sum("n_rows").alias("chain_rows")
    )
    age_window = Window.orderBy("age")
    return chain_daily_df.withColumns(
        {
            "rows_since": F.sum("chain_rows").over(age_window),
            "weight_since": F.sum(col("chain_rows") * _recency_weight(col("age"))).over(
                age_window
            ),
        }
    )


def _compute_store_shares(store_daily_df: DataFrame) -> DataFrame:
    age = col("age")
    gap_days = age - lag(age).over(Window.partitionBy("store_id").orderBy(age))
    flagged_df = store_daily_df.withColumn(
        "is_stray", coalesce(gap_days > _OUTLIER_GAP_DAYS, lit(False))
    )

    def total_since_opening(total_col: str) -> Column:
        return F.max(when(~col("is_stray"), col(total_col)))

    share = F.sum(col("n_rows") * _recency_weight(age)) / total_since_opening(
        "weight_since"
    )
    chain_rows_while_inactive = F.min(col("rows_since") - col("chain_rows"))
    share_while_open = F.sum("n_rows") / (
        total_since_opening("rows_since") - chain_rows_while_inactive
    )
    is_closed = (F.min(age) > _CLOSED_AFTER_DAYS) & (
        share_while_open * chain_rows_while_inactive >= _CLOSED_AFTER_ROWS
    )
    return flagged_df.groupBy("store_id").agg(
        when(is_closed, 0.0).otherwise(share).alias("share"),
        (count_rows_where(age <= _BASELINE_DAYS) / _BASELINE_DAYS).alias(
            "baseline_rows"
        ),
    )


def _compute_weekday_levels(sales_by_age: dict[int, int]) -> list[float]:
    """Return typical chain-wide sales per weekday, indexed by day offset from the start date."""
    if not sales_by_age:
        return [0.0] * 7
    sales, ages = np.array(
        sorted((n_rows, age) for age, n_rows in sales_by_age.items())
    ).T
    typical_sales = sales[np.searchsorted(sales.cumsum(), sales.sum() / 2)]
    weights = _recency_weight(ages) * np.minimum(
        sales / (_FULL_DAY_SHARE * typical_sales), 1
    )
    is_partial_week = np.ptp(ages) < 6
    weekday_masks = [
        ((ages + day_offset) % 7 == 0) | is_partial_week for day_offset in range(7)
    ]
    return [
        _trimmed_mean(sales[mask], weights[mask]) if mask.any() else 0.0
        for mask in weekday_masks
    ]


def _trimmed_mean(sorted_values: np.ndarray, weights: np.ndarray) -> float:
    cumulative_shares = np.insert(weights.cumsum(), 0, 0) / weights.sum()
    trimmed_weights = np.diff(
        cumulative_shares.clip(_TRIMMED_SHARE, 1 - _TRIMMED_SHARE)
    )
    return float(np.average(sorted_values, weights=trimmed_weights))

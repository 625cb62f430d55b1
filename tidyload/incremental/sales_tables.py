"""Maintain the sales table and its summaries from batches of new, late and redelivered rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from tidyload.incremental.dated_batch import (
    DatedBatch,
    Days,
    date_partition_filter,
    date_pushdown_filter,
    get_month_starts,
)
from tidyload.operators.lookup import join_null_safe
from tidyload.plans.feeds import SALES_SPEC, SALES_SCHEMA
from tidyload.scratch import materialize, transient_tables
from tidyload.sources.batch_tables import AppendTable, UpsertTable
from tidyload.sources.parquet import write_partitioned


class SalesTable:
    """All distinct clean sales loaded so far, each with its ``loaded_on`` date.

    Batches are deduplicated against the table itself, so redelivered rows are detected at any age.
    The table is partitioned by month of sale, and a merge reads only the dates in its batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SALES_SCHEMA}, loaded_on date, month date"
        self._table = AppendTable(spark, path, schema, partition_by=["month"])

    def batches(self) -> list[str]:
        """Return the names of the batches that have been merged, oldest first."""
        return list(self._table.batches())

    def merge(self, batch_name: str, sales: DataFrame) -> None:
        """Insert new rows from the distinct clean ``sales``, unless the batch is already merged.

        ``loaded_on`` is taken from the ``arrived_on`` column if present.
        """
        merged_batches = self.batches()
        if batch_name in merged_batches:
            return
        loaded_on = col("arrived_on") if "arrived_on" in sales.columns else lit(None)
        derived_columns = {
            "loaded_on": loaded_on.cast("date"),
            "month": trunc("date", "month"),
        }
        with transient_tables(sales.sparkSession):
            new_sales = (
                DatedBatch(sales).missing_from(self._history_of)
                if merged_batches
                else sales
            )
            self._table.append(
                batch_name, _cluster_by_day(new_sales.withColumns(derived_columns))
            )
        self._table.compact(_cluster_by_day)

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Return all stored sales, or only those inserted by the given batches."""
        return self._table.read(batch_names).select(*SALES_SPEC.names, "loaded_on")

    def _history_of(self, days: Days) -> DataFrame:
        pruned = self._table.read().filter(
            date_partition_filter(get_month_starts(days), "month")
            & date_pushdown_filter(days)
        )
        return pruned.select(*SALES_SPEC.names)


def _cluster_by_day(sales: DataFrame) -> DataFrame:
    """Cluster by date to limit the files per day, while splitting skewed dates across tasks."""
    return sales.hint("rebalance", "date").sortWithinPartitions("month", "date")


@dataclass(frozen=True)
class Measure:
    """A stored aggregate: its SQL type, its expression over sales, and how to merge partials."""

    sql_type: str
    of_sales: Callable[[], Column]
    combine: Callable[[str], Column]


N_SALES = Measure("bigint", lambda: count("*"), F.sum)
REVENUE = Measure("double", lambda: F.sum("sp"), F.sum)
FIRST_DATE = Measure("date", lambda: F.min("date"), F.min)
LAST_DATE = Measure("date", lambda: F.max("date"), F.max)


class SalesSummary:
    """Aggregates per key over distinct sales. A batch upserts only the keys with new sales."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, str],
        **measures: Measure,
    ) -> None:
        """``keys`` maps the grouping columns to their SQL types."""
        types = {
            **keys,
            **{name: measure.sql_type for name, measure in measures.items()},
        }
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
        self._keys = list(keys)
        self._measures = measures
        self._counted = SalesTable(spark, f"{path}/counted")
        self._totals = UpsertTable(spark, f"{path}/totals", schema, self._keys)

    def add(self, batch_name: str, sales: DataFrame) -> None:
        """Update the aggregates with the distinct clean ``sales`` that are not yet counted.

        Sales are stored before they are aggregated, so the aggregates can always catch up on a
        batch that a failed run only partially processed.
        """
        self._counted.merge(batch_name, sales)
        aggregated_batches = self._totals.batches()
        for name in self._counted.batches():
            if name not in aggregated_batches:
                self._totals.upsert(name, self._totals_with(self._counted.read([name])))

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._totals.read()

    def _totals_with(self, new_sales: DataFrame) -> DataFrame:
        deltas = new_sales.groupBy(*self._keys).agg(
            *[
                measure.of_sales().alias(name)
                for name, measure in self._measures.items()
            ]
        )
        partials = self._totals.read_keys_of(new_sales).unionByName(deltas)
        return partials.groupBy(*self._keys).agg(
            *[
                measure.combine(name).alias(name)
                for name, measure in self._measures.items()
            ]
        )


def open_product_summary(spark: SparkSession, path: str) -> SalesSummary:
    """Open the summary of sales count, revenue, and first and last sale date per product."""
    return SalesSummary(
        spark,
        path,
        {"product_id": "string"},
        n_sales=N_SALES,
        revenue=REVENUE,
        first_date=FIRST_DATE,
        last_date=LAST_DATE,
    )


def open_store_day_summary(spark: SparkSession, path: str) -> SalesSummary:
    """Open the summary of sales count and revenue per store and sale date."""
    keys = {"store_id": "string", "date": "date"}
    return SalesSummary(spark, path, keys, n_sales=N_SALES, revenue=REVENUE)


def backfill_dates(sales: DataFrame, path: str) -> DataFrame:
    """Backfill distinct clean ``sales``, overwriting only the date partitions with new rows.

    Returns every date in the table with ``rows_before``, ``rows_after`` and ``rewritten``.
    """
    stored = sales.sparkSession.read.schema(SALES_SCHEMA).parquet(path)
    counts_before = materialize(
        stored.groupBy("date").agg(count("*").alias("rows_before"))
    )

    new_sales = DatedBatch(
        DatedBatch(sales).missing_from(
            lambda days: stored.filter(date_partition_filter(days))
        )
    )
    is_rewritten = date_partition_filter(new_sales.days)
    # Spark stages the new partitions and commits them only after every task has read the old ones.
    replacement = stored.filter(is_rewritten).unionByName(new_sales.rows)
    updated = write_partitioned(replacement, path, ["date"], keep_other_partitions=True)

    counts_after = updated.groupBy("date").agg(count("*").alias("rows_after"))
    return join_null_safe(counts_after, counts_before, ["date"], "left").select(
        "date",
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
        is_rewritten.alias("rewritten"),
    )

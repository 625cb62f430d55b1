"""Compare a batch of sales with stored history while scanning as little history as possible."""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from tidyload.operators.comparison import get_prefilter_capacity, find_new_rows
from tidyload.operators.frequencies import value_counts
from tidyload.scratch import materialize_with_metrics

# Dates as yyyy-MM-dd, with None for null dates. The size is bounded by the number of calendar days.
Days = Collection[str | None]


class DatedBatch:
    """Distinct rows with a ``date``, materialized in scratch, and the ``days`` they cover."""

    def __init__(self, df: DataFrame) -> None:
        self.rows, metrics = materialize_with_metrics(
            df,
            n_rows=count("*"),
            n_undated=count_if(isnull("date")),
            days=collect_set("date").cast("array<string>"),
        )
        self.days: Days = (
            [*metrics["days"], None] if metrics["n_undated"] else metrics["days"]
        )
        self._n_rows = metrics["n_rows"]

    def missing_from(self, read_history: Callable[[Days], DataFrame]) -> DataFrame:
        """Return rows not in the history. ``read_history`` must cover at least the given days."""
        new_dfs = [
            find_new_rows(
                self.rows.filter(date_partition_filter(days)),
                n_rows,
                read_history(days),
            )
            for days, n_rows in self._parts()
        ]
        return reduce(DataFrame.unionByName, new_dfs)

    def _parts(self) -> list[tuple[Days, int]]:
        """Split a batch that exceeds the prefilter capacity into low- and high-volume days.

        This keeps a few late-arriving rows from forcing a shuffle of all history for their dates.
        """
        capacity = get_prefilter_capacity(self.rows.sparkSession)
        if self._n_rows <= max(capacity, 0):
            return [(self.days, self._n_rows)]
        counts = value_counts(
            self.rows, col("date").cast("string").alias("day")
        ).collect()
        counts.sort(key=lambda row: row.n_rows)
        n_small_days = sum(
            total <= capacity for total in accumulate(row.n_rows for row in counts)
        )
        return [
            ([row.day for row in group], sum(row.n_rows for row in group))
            for group in (counts[:n_small_days], counts[n_small_days:])
            if group
        ]


def date_partition_filter(days: Days, column: str = "date") -> Column:
    """Build a predicate that matches ``days`` and allows partition pruning. It is never null."""
    return coalesce(_null_safe_isin(days, column), lit(False))


def date_pushdown_filter(days: Days) -> Column:
    """Build a predicate for Parquet page skipping that keeps at least the rows for ``days``.

    Pushed-down filters shift the dates skipped by the 1582 Gregorian calendar reform, so all dates
    before 1583 are kept.
    """
    return _null_safe_isin(days, "date") | (col("date") < date(1583, 1, 1))


def get_month_starts(days: Days) -> Days:
    """Return the first day of each month covered by ``days``."""
    return {day and day[:-2] + "01" for day in days}


def _null_safe_isin(days: Days, column: str) -> Column:
    literals = sorted(f"DATE '{day}'" for day in days if day)
    in_days = expr(f"{column} IN ({', '.join(literals)})") if literals else lit(False)
    return in_days | isnull(column) if None in days else in_days

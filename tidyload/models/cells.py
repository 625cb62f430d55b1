"""Look up rows in a trained table using several feature views at once.

A view is a list of feature expressions, such as a row's product and price bin. Rows with equal
feature values share a cell of that view. One table holds the cells of all views, so training takes
one aggregation. Prediction takes one join per view, and only large views require a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    min_by,
    when,
    xxhash64,
)

from tidyload.operators.frames import stack
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import (
    HASH_TABLE_BYTES_PER_ROW,
    Lookup,
    get_broadcast_limit,
    lookup_join,
)
from tidyload.scratch import materialize

CELL_KEY = ("view", "cell")

_BYTES_PER_COUNT = 3 * 8 + HASH_TABLE_BYTES_PER_ROW


def log_bin(value: Column, width: float) -> Column:
    """Return the log-scale bin index for the given bin ``width``, or null if ``value`` <= 0."""
    return floor(log(value) / width)


def hash_cell(view: Sequence[Column]) -> Column:
    """Hash a view's features into a cell key, or return null if any feature is null."""
    is_complete = lit(True)
    for feature in view:
        is_complete &= feature.isNotNull()
    return when(is_complete, xxhash64(lit(len(view)), *view))


def explode_cells(
    df: DataFrame, views: Sequence[Sequence[Column]], *keep: str
) -> DataFrame:
    """Return ``keep``, ``view`` and ``cell`` for each row and view with no null features."""
    cell_exprs = [
        {"view": lit(index), "cell": hash_cell(view)}
        for index, view in enumerate(views)
    ]
    return stack(df, cell_exprs, keep).filter(col("cell").isNotNull())


class CellTable:
    """Lookup table of one value per cell, split by view so that small views can be broadcast."""

    def __init__(
        self, views: Sequence[Sequence[Column]], cells_df: DataFrame, value: str
    ) -> None:
        """Build one lookup per view from the ``view``, ``cell`` and given ``value`` columns."""
        self.names = [f"_{value}_{index}" for index in range(len(views))]
        self._cells = {
            f"_cell_{index}": hash_cell(view) for index, view in enumerate(views)
        }
        cells_df = materialize(cells_df.select(*CELL_KEY, value))
        self._lookups = [
            Lookup(
                cells_df.filter(col("view") == index).drop("view").toDF(key, name),
                [key],
            )
            for index, (key, name) in enumerate(zip(self._cells, self.names))
        ]

    def describe(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and one cell key column per view."""
        return df.select(*keep, *[cell.alias(key) for key, cell in self._cells.items()])

    def look_up(self, df: DataFrame) -> DataFrame:
        """Replace the keys from ``describe`` with the ``names`` value columns; null if unmatched."""
        ordered_lookups = sorted(self._lookups, key=lambda lookup: lookup.is_broadcast)
        for index, lookup in enumerate(ordered_lookups):
            # Materialize so that hot key detection does not repeat the previous join's shuffle.
            if index and not lookup.is_broadcast:
                df = materialize(df)
            df = self._join(df, lookup).drop(*lookup.keys)
        return df

    def _join(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        return lookup.join(df)


class CellCounts(CellTable):
    """Row counts per cell. Even in a large view, lookups shuffle only the rows of rare cells."""

    def __init__(
        self, views: Sequence[Sequence[Column]], df: DataFrame, n_rows: int
    ) -> None:
        super().__init__(
            views, value_counts(explode_cells(df, views), *CELL_KEY), "n_rows"
        )
        # Cells above this row count fit in a broadcast, regardless of the data distribution.
        self._frequent = (
            n_rows * _BYTES_PER_COUNT / max(1, get_broadcast_limit(df.sparkSession))
        )

    def _join(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        if lookup.is_broadcast:
            return lookup.join(df)
        _, count_col = lookup.table.columns
        joined_df = lookup_join(
            df, lookup.table.filter(col(count_col) > self._frequent), lookup.keys
        )
        rare_df = lookup.join(joined_df.filter(isnull(count_col)).drop(count_col))
        return joined_df.filter(isnotnull(count_col)).unionByName(rare_df)


class BackoffModel:
    """Model that predicts from the first view with a trained cell, from specific to general."""

    def __init__(
        self, views: Sequence[Sequence[Column]], cell_predictions: DataFrame
    ) -> None:
        """Build the model from ``view``, ``cell`` and ``answer``. The last view must be empty."""
        self._answers = CellTable(views, cell_predictions, "answer")

    def answer(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the prediction ``answer``, which is null if untrained.

        The ``keep`` columns must uniquely identify each row.
        """
        prediction_cols = self._answers.names
        matched_views = [
            when(isnotnull(name), index) for index, name in enumerate(prediction_cols)
        ]
        candidates_df = self._answers.look_up(self._answers.describe(df, keep)).select(
            *keep,
            coalesce(*prediction_cols).alias("answer"),
            coalesce(*matched_views).alias("view"),
        )
        return candidates_df.groupBy(*keep).agg(
            min_by("answer", "view").alias("answer")
        )

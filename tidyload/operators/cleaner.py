"""Apply a per-column cleaning spec as one projection, one filter and one deduplication."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tidyload.operators.frames import (
    add_pushdown_barrier,
    dedupe_rows,
    named,
    require_keys,
)

Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class ColumnSpec:
    """An output column's name, ordered cleaning rules, and source column name if different."""

    name: str
    rules: Sequence[Rule] = ()
    source: str | None = None

    @property
    def raw_name(self) -> str:
        return self.source or self.name

    def apply(self, value: Column) -> Column:
        """Apply the rules to a raw value in order."""
        for rule in self.rules:
            value = rule(value)
        return value


@dataclass(frozen=True)
class CleaningSpec:
    """A feed's column specs in output order, and its keys. Rows missing a key are dropped."""

    columns: Sequence[ColumnSpec]
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"column names repeat: {self.names}")
        self._require_known(self.keys)

    def __getitem__(self, name: str) -> ColumnSpec:
        self._require_known([name])
        return self.columns[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def raw_names(self) -> list[str]:
        return [column.raw_name for column in self.columns]

    def with_rules(self, **rules: Sequence[Rule]) -> "CleaningSpec":
        """Return a copy with the rules of the given columns replaced."""
        self._require_known(list(rules))
        columns = [
            replace(column, rules=rules.get(column.name, column.rules))
            for column in self.columns
        ]
        return replace(self, columns=columns)

    def _require_known(self, names: Sequence[str]) -> None:
        unknown = [name for name in names if name not in self.names]
        if unknown:
            raise ValueError(f"{unknown} are not among the columns {self.names}")


def repair(
    raw: DataFrame, spec: CleaningSpec, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply the column rules without dropping rows. ``keep`` columns come first, unchanged."""
    repaired_cols = [
        column.apply(named(column.raw_name)).alias(column.name)
        for column in spec.columns
    ]
    return raw.select(*keep, *repaired_cols)


def repair_and_require_keys(
    raw: DataFrame, spec: CleaningSpec, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Repair the rows and drop those with a missing key, without deduplicating."""
    return require_keys(
        add_pushdown_barrier(repair(raw, spec, keep), spec.keys), spec.keys
    )


def clean(
    raw: DataFrame, spec: CleaningSpec, within: Sequence[Column | str] = ()
) -> DataFrame:
    """Repair the rows, drop those with a missing key, and deduplicate.

    Deduplication runs after repair, so rows that normalize to the same values count as duplicates.
    With ``within`` it runs per file, delivery or other group, and those columns are returned too.
    """
    repaired_df = add_pushdown_barrier(repair(raw, spec, within), spec.names)
    return dedupe_rows(require_keys(repaired_df, spec.keys))

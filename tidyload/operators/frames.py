"""Basic DataFrame operators, each usable with ``DataFrame.transform``."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_names(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename every column to lower snake case, unless ``mapping`` overrides its name."""
    mapping = mapping or {}
    names = [
        mapping.get(name) or "_".join(re.findall("[A-Za-z0-9]+", name)).lower()
        for name in df.columns
    ]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(
            f"columns {df.columns} do not normalize to distinct names: {names}"
        )
    return df.toDF(*names)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= named(name).isNotNull()
    return condition


def null_bitmask(columns: Sequence[str]) -> Column:
    """Return a bitmask with bit i set if ``columns[i]`` is null. Supports up to 63 columns."""
    bits = [
        named(name).isNull().cast("bigint") * 2**index
        for index, name in enumerate(columns)
    ]
    return sum(bits, lit(0))


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the ``keys`` columns."""
    return df.filter(all_not_null(keys))


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on expensive ``columns``, leaving the data unchanged.

    Spark pushes a filter through a projection by duplicating the projection's expressions in it. It
    cannot do so through a generator, even one like this that yields a single row.
    """
    if not columns:
        return df
    other_cols = [named(name) for name in df.columns if name not in columns]
    barrier_df = df.select(*other_cols, inline(array(struct(*map(named, columns)))))
    return project(barrier_df, df.columns)


def stack(
    df: DataFrame, projections: Sequence[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each row into one row per projection, with the ``keep`` columns first.

    All projections must define the same columns. Their values are computed before the generator,
    where Spark can eliminate common subexpressions.
    """
    exprs, structs = {}, []
    for index, projection in enumerate(projections):
        exprs |= {f"_{name}_{index}": expr for name, expr in projection.items()}
        structs.append(
            struct(*[col(f"_{name}_{index}").alias(name) for name in projection])
        )
    return df.withColumns(exprs).select(*keep, inline(array(*structs)))


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in the given order."""
    return df.select(*map(named, columns))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row causes no skew.
    """
    return df.distinct()


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (ascending, nulls last), or any ``n`` if unset."""
    if order_by:
        df = df.orderBy(*[named(name).asc_nulls_last() for name in order_by])
    return df.limit(n)

"""Build a curated table from the raw export, standardizing spellings and imputing nulls."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tidyload.matching.spellings import cluster_locations, cluster_product_ids
from tidyload.operators.cleaner import clean
from tidyload.operators.covering import drop_covered_rows
from tidyload.operators.lookup import Lookup
from tidyload.operators.sparse_lookup import sparse_join
from tidyload.plans.feeds import SALES_SPEC, SALES_RECOVERY_SPEC
from tidyload.plans.gap_filling import fill_amounts, fill_text
from tidyload.scratch import materialize_result, release
from tidyload.sources.parquet import ParquetTarget

_DECIMALS = 6


def load_curated(raw: DataFrame, target: ParquetTarget) -> dict[str, int]:
    """Overwrite ``target`` with the curated rows and return the raw and per-stage row counts.

    Each stage deduplicates its output, so the next computes counts and modes on distinct rows.
    """
    stages = {
        "recovered": partial(clean, spec=SALES_RECOVERY_SPEC),
        "product ids unified": lambda sales: _standardize_spellings(
            sales, cluster_product_ids(sales)
        ),
        "locations unified": lambda sales: _standardize_spellings(
            sales, cluster_locations(sales)
        ),
        "texts filled": _impute_text,
        "amounts filled": _impute_amounts,
        "partial duplicates dropped": partial(drop_covered_rows, keys=SALES_SPEC.keys),
    }
    sales, counts = raw, {"raw": raw.count()}
    for name, stage in stages.items():
        previous, sales = sales, materialize_result(
            raw.sparkSession, partial(stage, sales)
        )
        counts[name] = sales.count()
        if previous is not raw:
            release(previous)
    target.replace(sales)
    release(sales)
    return counts


def _standardize_spellings(sales: DataFrame, clusters: DataFrame) -> DataFrame:
    spelling, _, canonical, _ = clusters.columns
    corrections = clusters.filter(col(spelling) != col(canonical)).select(
        spelling, canonical
    )
    joined = sparse_join(sales, Lookup(corrections, [spelling]))
    standardized = joined.withColumn(spelling, coalesce(canonical, spelling))
    return _deduplicate_changed_rows(standardized, is_changed=isnotnull(canonical))


def _impute_text(sales: DataFrame) -> DataFrame:
    is_changed = col("location_filled") | col("category_filled")
    return _deduplicate_changed_rows(fill_text(sales), is_changed)


def _impute_amounts(sales: DataFrame) -> DataFrame:
    """Impute missing amounts, rounding them so that imputed rows match complete duplicates."""
    rounded = {
        name: when(col("filled") == name, F.round(name, _DECIMALS)).otherwise(col(name))
        for name in ("mrp", "discount", "sp")
    }
    return _deduplicate_changed_rows(
        fill_amounts(sales).withColumns(rounded), isnotnull("filled")
    )


def _deduplicate_changed_rows(sales: DataFrame, is_changed: Column) -> DataFrame:
    """Deduplicate the output of a stage whose input had no duplicates.

    Unchanged rows are still distinct from each other, so they do not need another shuffle.
    """
    changed = Lookup(
        sales.filter(is_changed).select(*SALES_SPEC.names).distinct(), SALES_SPEC.names
    )
    unchanged = sales.filter(~is_changed).select(*SALES_SPEC.names)
    return sparse_join(unchanged, changed, "left_anti").unionByName(changed.table)

"""Sales facts with store and product dimensions, whose surrogate keys are stable across reloads."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when, zeroifnull

from tidyload.operators.frames import stack
from tidyload.operators.frequencies import value_counts
from tidyload.operators.lookup import lookup_join
from tidyload.operators.ordering import add_running_total
from tidyload.plans.feeds import AMOUNTS
from tidyload.scratch import materialize, materialize_with_metrics, transient_tables
from tidyload.sources import filesystem
from tidyload.sources.parquet import ParquetTarget


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate ``key`` and most frequent ``label`` per ``natural_id``."""

    target: ParquetTarget
    key: str
    natural_id: str
    label: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dimension, or return an empty DataFrame before the first load."""
        paths = [self.target.path] if filesystem.exists(spark, self.target.path) else []
        schema = f"{self.key} bigint, {self.natural_id} string, {self.label} string"
        return spark.read.schema(schema).parquet(*paths)

    def update(self, members: DataFrame, max_key: int) -> None:
        """Overwrite the table with ``members``, assigning new members keys after ``max_key``."""
        surrogate_key = coalesce("key", col("running") + max_key)
        df = members.select(surrogate_key, "id", "label")
        self.target.replace(df.toDF(self.key, self.natural_id, self.label))


class StarSchema:
    """A star schema stored as ``stores``, ``products`` and ``facts`` tables under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        stores, products, self._facts = [
            ParquetTarget(f"{path}/{name}") for name in ("stores", "products", "facts")
        ]
        self._spark = spark
        self._dimensions = (
            Dimension(stores, "store_key", "store_id", "store_location"),
            Dimension(products, "product_key", "product_id", "product_category"),
        )

    def load(self, sales: DataFrame) -> None:
        """Upsert the dimensions, then overwrite the fact table with one row per clean sale.

        Surrogate keys never change, so existing facts stay valid if the load fails between steps.
        """
        with transient_tables(self._spark):
            facts = sales = materialize(sales)
            members, max_keys = self._members(sales)
            for index, dimension in enumerate(self._dimensions):
                dimension.update(
                    members.filter(_in_dimension(index)), max_keys[dimension.key]
                )
                key_lookup = dimension.read(self._spark).drop(dimension.label)
                facts = lookup_join(facts, key_lookup, [dimension.natural_id], "inner")
            self._facts.replace(
                facts.select("store_key", "product_key", *AMOUNTS, "date")
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to both dimensions."""
        joined = facts = self._facts.read(self._spark)
        # Join products first, while rows are narrow: they exceed the broadcast limit much sooner.
        for dimension in reversed(self._dimensions):
            joined = lookup_join(
                joined, dimension.read(self._spark), [dimension.key], "inner"
            )
        dimension_cols = [
            name for dim in self._dimensions for name in (dim.natural_id, dim.label)
        ]
        return joined.select(*facts.columns, *dimension_cols)

    def _members(self, sales: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the members of all dimensions and each dimension's maximum existing key.

        Labels are updated only for IDs present in ``sales``. New IDs have a null ``key``;
        ``running`` holds their row number within their ``dimension``, ordered by ID.
        """
        key, existing, metrics = col("key"), [], {}
        for index, dimension in enumerate(self._dimensions):
            df = dimension.read(self._spark).toDF("key", "id", "label")
            existing.append(df.withColumn("dimension", lit(index)))
            metrics[dimension.key] = zeroifnull(F.max(when(_in_dimension(index), key)))

        incoming = self._usual_labels(sales)
        joined = reduce(DataFrame.union, existing).join(
            incoming, ["id", "dimension"], "full"
        )
        label = when(col("sells"), col("usual")).otherwise(col("label")).alias("label")
        relabelled = joined.select("dimension", "key", "id", label)
        members, max_keys = materialize_with_metrics(relabelled, **metrics)

        known = members.filter(key.isNotNull())
        new = members.filter(key.isNull()).drop("key")
        numbered = add_running_total(new, ["dimension"], ["id"], lit(1)).drop("total")
        return (
            materialize(known.unionByName(numbered, allowMissingColumns=True)),
            max_keys,
        )

    def _usual_labels(self, sales: DataFrame) -> DataFrame:
        """Find each ID's most frequent non-null label in one scan, using the smallest on ties."""
        projections = [
            {
                "id": col(dim.natural_id),
                "dimension": lit(index),
                "label": col(dim.label),
            }
            for index, dim in enumerate(self._dimensions)
        ]
        label = col("label")
        most_frequent_label = min_by(
            label, struct(label.isNull(), -col("n_rows"), label)
        )
        return (
            value_counts(stack(sales, projections), "id", "dimension", "label")
            .groupBy("id", "dimension")
            .agg(most_frequent_label.alias("usual"), lit(True).alias("sells"))
        )


def _in_dimension(index: int) -> Column:
    return col("dimension") == index

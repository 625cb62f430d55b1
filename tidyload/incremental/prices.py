"""Price list and history, built from clean updates that may be late, duplicated or out of order.

A product's latest update is determined by ``valid_from``, with ties broken by the later
``received_at`` and then the higher ``update_id``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, max_by, struct, when

from tidyload.functions.money import HALF_CENT
from tidyload.operators.timelines import join_as_of
from tidyload.scratch import materialize, release
from tidyload.sources.batch_tables import UpsertTable

_PRECEDENCE_COLUMNS = ("valid_from", "received_at", "update_id")
_LISTING_COLUMNS = ("product_category", "mrp", "cp")
UPDATE_SCHEMA = (
    "update_id bigint, received_at timestamp_ntz, product_id string, product_category string, "
    "mrp double, cp double, valid_from date, withdrawn boolean"
)


class PriceList:
    """The latest price of every product that has not been withdrawn.

    A withdrawal removes a product from the list but is stored as a tombstone, so that an older,
    late-arriving update cannot restore the product.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._winners = UpsertTable(spark, path, UPDATE_SCHEMA, keys=["product_id"])

    def apply(self, batch_name: str, updates: DataFrame) -> None:
        """Upsert or soft-delete the products whose stored record is superseded by ``updates``."""
        updates = materialize(_get_latest_updates(updates, ["product_id"]))
        stored = self._winners.read_keys_of(updates).withColumn("is_stored", lit(True))
        candidates = stored.unionByName(updates.withColumn("is_stored", lit(False)))
        latest = _get_latest_updates(
            candidates, ["product_id"], (*_PRECEDENCE_COLUMNS, "is_stored")
        )
        self._winners.upsert(
            batch_name, latest.filter(~col("is_stored")).drop("is_stored")
        )
        release(updates)

    def read(self) -> DataFrame:
        """Return the current price list."""
        active = self._winners.read().filter(~col("withdrawn"))
        return active.select("product_id", *_LISTING_COLUMNS, "valid_from", "update_id")


def build_price_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of listings, from ``valid_from`` to an exclusive ``valid_to``.

    Updates are first deduplicated to the latest per product and day, which bounds the window size.
    """
    daily_updates = _get_latest_updates(updates, ["product_id", "valid_from"])
    window = Window.partitionBy("product_id").orderBy("valid_from")
    listing = when(~col("withdrawn"), struct(*_LISTING_COLUMNS))
    return (
        daily_updates.withColumn(
            "is_change", ~listing.eqNullSafe(lag(listing).over(window))
        )
        .filter("is_change")
        .withColumn("valid_to", lead("valid_from").over(window))
        .filter(~col("withdrawn"))
        .select("product_id", "valid_from", "valid_to", *_LISTING_COLUMNS)
    )


def check_list_prices(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the ``list_mrp`` as of each sale's date, and a ``status`` comparing it with ``mrp``."""
    daily_updates = _get_latest_updates(updates, ["product_id", "valid_from"])
    versions = daily_updates.select("product_id", "valid_from", "mrp", "withdrawn")
    effective_version = col("in_force")
    status = (
        when(isnull("date"), "undated")
        .when(effective_version.isNull(), "unlisted")
        .when(effective_version.withdrawn, "withdrawn")
        .when(isnull("mrp") | effective_version.mrp.isNull(), "no_price")
        .when(F.abs(col("mrp") - effective_version.mrp) > HALF_CENT, "differs")
        .otherwise("ok")
    )
    list_mrp = when(~effective_version.withdrawn, effective_version.mrp)
    joined = join_as_of(
        materialize(sales), versions, "product_id", "date", since="valid_from"
    )
    return joined.select(
        *sales.columns, list_mrp.alias("list_mrp"), status.alias("status")
    )


def _get_latest_updates(
    updates: DataFrame, keys: list[str], precedence=_PRECEDENCE_COLUMNS
) -> DataFrame:
    update = struct(*updates.drop(*keys).columns)
    latest = updates.groupBy(*keys).agg(
        max_by(update, struct(*precedence)).alias("winner")
    )
    return latest.select(*keys, "winner.*")

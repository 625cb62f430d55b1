"""Matching jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidyload.matching import resends, spellings
from tidyload.plans.feeds import clean_export, clean_export_and_feed
from tidyload.plans.queries import clean_store_directory


def location_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of cleaned locations under the most frequent spelling."""
    return spellings.cluster_locations(clean_export(spark, data_dir))


def product_id_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equally priced product ids that differ by one digit under the most frequent id."""
    return spellings.cluster_product_ids(clean_export(spark, data_dir))


def match_unlisted_store_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match store ids missing from the store directory to the listed id they misspell, if any."""
    stores = clean_store_directory(spark, data_dir)
    return spellings.match_store_ids(clean_export(spark, data_dir), stores)


def link_damaged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate corrupted resends in the export and daily feed, keeping the best row per sale."""
    return resends.select_best_versions(
        resends.link_resends(clean_export_and_feed(spark, data_dir))
    )

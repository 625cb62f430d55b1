"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve the input columns. See each operator for its handling of null, empty,
duplicate and very long texts. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tidyload.llm.decontamination import drop_contaminated
from tidyload.llm.mixing import explode_copies
from tidyload.llm.near_duplicates import drop_near_duplicates
from tidyload.llm.pii.redaction import redact_personal_data
from tidyload.llm.quality import drop_low_quality
from tidyload.llm.queries import build_training_mix
from tidyload.llm.sketches import Similarity
from tidyload.scratch import materialize_result, release
from tidyload.sources.parquet import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the training mix, numbered by ``epoch``."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    row_with_epoch = col("row").withField("epoch", col("epoch"))
    return (
        explode_copies(build_training_mix(packed_df))
        .select(row_with_epoch.alias("row"))
        .select("row.*")
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        materialized_df = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(docs)
        docs = materialized_df
    return docs

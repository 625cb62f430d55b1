"""Jobs that run the operators on a directory of ``documents``, ``pages`` and ``benchmark`` tables."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from tidyload.llm import quality
from tidyload.llm.columns import null_to_empty
from tidyload.llm.decontamination import flag_contaminated
from tidyload.llm.html_text import extract_main_text
from tidyload.llm.licenses import scan_licenses
from tidyload.llm.mixing import assign_round_robin_weights, mix_manifest, mix_sources
from tidyload.llm.near_duplicates import group_near_duplicates
from tidyload.llm.pii.redaction import find_personal_data
from tidyload.llm.pii.spans import CERTAIN_KINDS
from tidyload.llm.sketches import Similarity
from tidyload.llm.token_counts import count_tokens
from tidyload.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_terms,
    train_url_model,
)
from tidyload.sources.parquet import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_POLICY = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text content of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    config = Similarity(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), config)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license and list its notices as ``license:start:end``."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        size("notices").cast("long").alias("n_notices"),
        array_max("notices.containment").alias("containment"),
        _format_spans(col("notices"), "license").alias("notices"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_POLICY``, falling back to a spam host classifier."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, train_url_model(label_by_terms(pages)), URL_POLICY
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the ``build_training_mix`` output."""
    manifest_df = build_training_mix(
        read_table(spark, data_dir, "documents"), mix_manifest
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return manifest_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and evaluate the quality rules for each document.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    metrics = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    evaluated_df = quality.judge_quality(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    is_short, is_repetitive = [
        rule.rejects(col(rule.measure.__name__), col("n_words"))
        for rule in (quality.TOO_SHORT, quality.REPETITIVE)
    ]
    base_failed = (is_short | is_repetitive).alias("base_failed")
    return evaluated_df.select(
        "doc_id", *[metric.__name__ for metric in metrics], base_failed, "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with a benchmark passage and report where it occurs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash the ``is_certain`` spans."""
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_certain_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS],
        sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def build_training_mix(
    docs: DataFrame, mix_fn: Callable[..., DataFrame] = mix_sources
) -> DataFrame:
    """Build a mix targeting 150% of the input word count, capped at two epochs.

    Sources are assigned the weights 3, 1 and 2 in round-robin order.
    """
    return mix_fn(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def get_equivalent_sql(job: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return a DuckDB query that reproduces the job's full result, or None if there is no equivalent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(entries, ",")

"""URL filtering with allow/block policy rules and a fallback classifier.

The classifier uses boosted trees over lexical URL features and the block rate of labelled URLs with
the same host suffix. It is trained on a bounded sample and evaluated as a single SQL expression.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tidyload.llm.boosting import BoostedTrees
from tidyload.llm.columns import (
    bounded_sample,
    null_to_empty,
    restore_columns,
    stash_columns,
)
from tidyload.operators.frames import add_pushdown_barrier
from tidyload.operators.lookup import Lookup
from tidyload.scratch import materialize, release

# Hostname keywords that indicate gambling, pharmacy spam, adult sites, piracy or ad servers.
SPAM_TERMS = (
    *("casino", "poker", "slots", "bets", "betting", "lottery"),
    *("pills", "viagra", "cialis"),
    *("porn", "xxx", "escort"),
    *("warez", "torrent", "keygen"),
    *("ads", "adserver", "popunder"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Captures the hostname without user info, port or trailing dot, none of which identify the site.
_HOSTNAME_PATTERN = r"(?s)^(?:.*@)?+(.*?)\.?(?::[0-9]*+)?\z"

# Three labels cover the registrable domain under a two-label public suffix such as co.uk.
_SUFFIX_LENGTHS = (1, 2, 3)
_N_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_suffix = _ascii_lower(lit(f".{self.host}"))
        return concat(lit("."), host).endswith(host_suffix) & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Trained boosted trees and the label counts by host suffix used to build their features."""

    trees: BoostedTrees
    suffix_counts: Mapping[int, Lookup]


def label_by_terms(urls_df: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Label each ``url`` as ``blocked`` if any word in its host is in ``terms``.

    These weak labels can bootstrap a model when no manually reviewed URLs are available.
    """
    host_words = split(_parts("url")["host"], "[^a-z]+")
    is_blocked = arrays_overlap(host_words, lit(list(terms)).cast("array<string>"))
    return urls_df.select("url", is_blocked.alias("blocked"))


def train_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
) -> UrlModel:
    """Train a URL classifier on the ``url`` and ``blocked`` columns.

    Suffix counts use all rows, while the trees are fitted on at most ``max_training_rows``. Rows
    with nulls are dropped and the rest are deduplicated. A model trained on empty input allows
    every URL.
    """
    examples_df = materialize(
        labelled_df.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    parsed_df = examples_df.withColumns(_parts("url"))
    suffix_counts = {
        suffix_length: _count_by_suffix(parsed_df, suffix_length)
        for suffix_length in _SUFFIX_LENGTHS
    }
    sample_df = materialize(
        bounded_sample(parsed_df, max_training_rows, "url", "blocked")
    )
    features_df, feature_names = _add_features(sample_df, suffix_counts)
    rows = sorted(features_df.select("blocked", *feature_names).collect())
    release(examples_df, sample_df)
    training_data = np.array(rows, np.float64).reshape(
        len(rows), 1 + len(feature_names)
    )
    return UrlModel(
        BoostedTrees.fit(training_data[:, 1:], training_data[:, 0], n_trees, depth),
        suffix_counts,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. The longest matching rule sets the verdict, with ties broken by rule
    order. If no rule matches, ``rule`` is null and the model's prediction is used.

    Rows are classified independently and without truncation. Existing columns with the output names
    are overwritten.
    """
    features_df, feature_names = _add_features(
        stash_columns(pages, **_parts("url")), model.suffix_counts
    )
    probability = 1 / (1 + exp(-expr(model.trees.log_odds_sql(feature_names))))
    scored_df = features_df.withColumns(
        {"block_probability": probability, "fit": _match_best_rule(rules)}
    )
    model_verdict = when(col("block_probability") > block_threshold, "block").otherwise(
        "allow"
    )
    classified_df = scored_df.withColumns(
        {"rule": col("fit.rule"), "verdict": coalesce("fit.verdict", model_verdict)}
    )
    return restore_columns(
        classified_df, pages, "host", "path", "rule", "verdict", "block_probability"
    )


def _parts(url_col: str) -> dict[str, Column]:
    host, path = [
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    return {"url": null_to_empty(url_col), "host": _ascii_lower(host), "path": path}


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_best_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _count_by_suffix(examples_df: DataFrame, suffix_length: int) -> Lookup:
    """Compute out-of-fold counts of labelled and blocked URLs for each host suffix and fold.

    A URL's own fold is excluded from its features to prevent target leakage.
    """
    out_of_fold_masks = [_assign_fold() != fold for fold in range(_N_FOLDS)]
    counts_df = examples_df.groupBy(
        _extract_host_suffix(suffix_length).alias("suffix")
    ).agg(
        array([count_if(mask) for mask in out_of_fold_masks]).alias(
            f"n_labelled_{suffix_length}"
        ),
        array([count_if(mask & col("blocked")) for mask in out_of_fold_masks]).alias(
            f"n_blocked_{suffix_length}"
        ),
    )
    return Lookup(counts_df, ["suffix"])


def _extract_host_suffix(suffix_length: int) -> Column:
    return substring_index(
        regexp_extract("host", _HOSTNAME_PATTERN, 1), ".", -suffix_length
    )


def _assign_fold() -> Column:
    return pmod(F.hash("url"), lit(_N_FOLDS))


def _add_features(
    urls_df: DataFrame, suffix_counts: Mapping[int, Lookup]
) -> tuple[DataFrame, list[str]]:
    """Add features derived from ``url``, ``host`` and ``path``; return the DataFrame and feature names."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "n_parameters": regexp_count(query, lit("[^&]+")),
        "n_host_hyphens": regexp_count(host, lit("-")),
        "n_escapes": regexp_count(url, lit("[%@]")),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }
    for suffix_length, lookup in suffix_counts.items():
        urls_df = lookup.join(
            urls_df.withColumn("suffix", _extract_host_suffix(suffix_length))
        )
        n_labelled, n_blocked = [
            coalesce(col(f"{name}_{suffix_length}")[_assign_fold()], lit(0))
            for name in ("n_labelled", "n_blocked")
        ]
        features[f"suffix_{suffix_length}_magnitude"] = floor(log2(n_labelled + 1))
        features[f"suffix_{suffix_length}_block_rate"] = (n_blocked + 0.5) / (
            n_labelled + 1
        )
    return add_pushdown_barrier(urls_df.withColumns(features), list(features)), list(
        features
    )


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(F.length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""
    sorted_chars = array_join(sort_array(split(text, "")), "")
    runs = regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0)
    weighted_log_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + F.length(run) * log2(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_log_sum / length

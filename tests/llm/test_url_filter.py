"""Test URL rules on handpicked cases and boosted tree accuracy on synthetic, held-out URLs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import assert_passes_columns_through, generate_text
from tests.support import assert_same_rows, get_physical_plan
from tidyload.llm.boosting import BoostedTrees
from tidyload.llm.queries import URL_POLICY
from tidyload.llm.url_filter import classify_urls, label_by_terms, train_url_model

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(n_urls, seed):
    """Generate labelled URLs where spam has a bad suffix, a random host or many query parameters."""
    rng, rows = random.Random(seed), []
    for _ in range(n_urls):
        signal = rng.choice([None, None, None, "suffix", "host", "query"])
        host, path = generate_text(2, rng.random()).split()
        host = f"{rng.getrandbits(64):x}" if signal == "host" else host
        suffix = "tset" if signal == "suffix" else "test"
        query = "&".join(
            ["k=v"] * (rng.randint(5, 9) if signal == "query" else rng.randrange(3))
        )
        rows.append((f"https://{host}.{suffix}/{path}?{query}", signal is not None))
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        spark.createDataFrame([(None, True), ("a://b", None)], LABELLED_URL_SCHEMA)
    )


def test_model_generalizes_to_held_out_urls(spark):
    noisy_rows = [
        (url, blocked != (n % 20 == 0))
        for n, (url, blocked) in enumerate(generate_labelled_urls(4000, 0))
    ]
    model = train_url_model(
        spark.createDataFrame(noisy_rows * 2, LABELLED_URL_SCHEMA),
        max_training_rows=2000,
    )
    classified_df = classify_urls(
        spark.createDataFrame(generate_labelled_urls(1000, 1), LABELLED_URL_SCHEMA),
        model,
    )
    assert (
        classified_df.filter((col("verdict") == "block") == col("blocked")).count()
        >= 980
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_site_verdict_ignores_subdomain_userinfo_and_port(spark):
    sites = {
        f"{name}.co.test": n % 3 == 0
        for n, name in enumerate(generate_text(60, "sites").split())
    }
    training_rows = [
        (f"https://{site}/{page}", blocked)
        for site, blocked in sites.items()
        for page in range(12)
    ]
    templates = (
        "https://new.{}/",
        "https://{}:8080/",
        "https://a.b@{}/",
        "https://{}./",
    )
    variants = [
        (template.format(site), blocked)
        for site, blocked in sites.items()
        for template in templates
    ]
    model = train_url_model(spark.createDataFrame(training_rows, LABELLED_URL_SCHEMA))
    classified_df = classify_urls(
        spark.createDataFrame(variants, LABELLED_URL_SCHEMA), model
    )
    assert_same_rows(classified_df.select("url", col("verdict") == "block"), variants)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/fr/" + "é😀%20/" * 40_000
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://É.example.com/de/\n://#c",
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        ("ftp://u@a.net:21/", "u@a.net:21", "/", None, "allow"),
        (f"://x.org{long_path}", "x.org", long_path, "org/fr/", "allow"),
        *[
            (url, "", "", None, "allow")
            for url in ("example.net/", "", "://", None, None)
        ],
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert_same_rows(
        classify_urls(urls_df, untrained, URL_POLICY).drop("block_probability"), cases
    )


def test_label_by_terms_matches_only_whole_words_in_host(spark):
    cases = [
        ("a://m.Free-Bets.test/", True),
        ("a://roads.test/casino", False),
        (None, False),
    ]
    assert_same_rows(
        label_by_terms(spark.createDataFrame(cases, LABELLED_URL_SCHEMA)), cases
    )


def test_boosted_tree_scores_match_in_sql_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3)) / 7
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    trees = BoostedTrees.fit(features, labels, n_trees=10, depth=3)
    df = spark.createDataFrame(features.tolist(), "a double, b double, c double")
    sql_scores = [
        row[0] for row in df.selectExpr(trees.log_odds_sql(df.columns)).collect()
    ]
    assert sql_scores == pytest.approx(trees.log_odds(features))
    assert ((trees.log_odds(features) > 0) == labels).all()


def test_other_columns_pass_through(spark, untrained):
    assert_passes_columns_through(
        lambda df: classify_urls(df, untrained),
        spark.createDataFrame([("a://b",)], "url string"),
        *("host", "path", "rule", "verdict", "block_probability"),
    )

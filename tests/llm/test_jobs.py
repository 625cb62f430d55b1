"""Test the corpus jobs and pipeline on generated, edge-case and empty tables."""

import html
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tidyload.llm import queries
from tidyload.sources.parquet import read_table

# Synthetic data: one document to exercise each pipeline stage, plus clean control documents.
BENCHMARK_ITEM = generate_text(30, "item")
INJECTED_DOCS = {
    100: generate_text(200, "original"),
    101: replace_words(generate_text(200, "original"), [7, 99], 0),
    102: f"{generate_text(80, 'leak')} {BENCHMARK_ITEM}",
    103: f"{generate_text(80, 'private')} ann@example.org",
    104: generate_text(80, "junk").replace(" ", "### "),
    **{doc_id: generate_text(50, doc_id) for doc_id in range(200, 240)},
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), *INJECTED_DOCS, 200]
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *INJECTED_DOCS.values(), INJECTED_DOCS[200]],
        ids,
        [None],
    )
    tables = {
        "documents": docs,
        "benchmark": spark.createDataFrame(
            [(None, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
        ),
        "pages": docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
    }
    edge_case_path = tmp_path_factory.mktemp("odd_corpus")
    empty_path = tmp_path_factory.mktemp("empty_corpus")
    for name, df in tables.items():
        df = with_conflicting_columns(
            df, "kept", "size", "spans", "host", "n_tokens", "epoch"
        )
        df.write.parquet(str(edge_case_path / f"{name}.parquet"))
        df.limit(0).write.parquet(str(empty_path / f"{name}.parquet"))
    return {
        "generated": str(data_root / "sf0.01"),
        "odd": str(edge_case_path),
        "empty": str(empty_path),
    }


@pytest.mark.parametrize("tables", ["generated", "odd"])
@pytest.mark.parametrize(
    "job", [queries.document_quality, queries.near_duplicate_groups]
)
def test_result_matches_equivalent_sql(spark, folders, job, tables):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, folders[tables], "documents").toArrow()
        )
        expected = connection.sql(queries.get_equivalent_sql(job))
        result_df = job(spark, folders[tables])
        expected_types = [str(dtype).lower() for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        queries.page_main_text,
        queries.document_licenses,
        queries.document_token_counts,
        queries.url_verdicts,
        queries.source_mix,
        queries.benchmark_leaks,
        queries.personal_data_spans,
    ],
)
def test_returns_one_result_per_edge_case_row(spark, folders, job):
    id_counts = Counter(
        row.doc_id for row in read_table(spark, folders["odd"], "documents").collect()
    )
    assert Counter(row[0] for row in job(spark, folders["odd"]).collect()) == id_counts


def test_extracts_exact_article_text_from_generated_pages(spark, folders):
    expected = []
    for page in read_table(spark, folders["generated"], "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, folders["generated"]), expected)


def test_quality_results_match_generated_labels(spark, folders):
    labels_df = read_table(spark, folders["generated"], "labels")
    quality_df = queries.document_quality(spark, folders["generated"]).join(
        labels_df, "doc_id"
    )
    confusion_matrix = Counter(
        quality_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_identifies_all_generated_license_notices(spark, folders):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            doc.doc_id,
            next(
                (
                    license_id
                    for notice, license_id in license_by_notice.items()
                    if notice in doc.text
                ),
                None,
            ),
        )
        for doc in read_table(spark, folders["generated"], "documents").collect()
    ]
    licenses_df = queries.document_licenses(spark, folders["generated"])
    assert_same_rows(licenses_df.select("doc_id", "license"), expected)


def test_pipeline_applies_all_stages(spark, folders):
    rows = corpus_pipeline.run(spark, folders["odd"]).collect()
    first_epoch = {row.doc_id: row for row in rows if row.epoch == 1}
    assert sorted(first_epoch) == [10, 12, 100, 103, *range(200, 240)]
    assert max(Counter((row.doc_id, row.epoch) for row in rows).values()) == 1
    assert {row.epoch for row in rows} == {1, 2} and {row["a.b"] for row in rows} == {
        "mine"
    }
    assert first_epoch[103].text == f"{generate_text(80, 'private')} [EMAIL]"
    assert all(row.n_chars == len(row.text) for row in rows)


def test_pipeline_returns_no_rows_for_empty_input(spark, folders):
    assert not corpus_pipeline.run(spark, folders["empty"]).collect()

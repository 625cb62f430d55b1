"""Synthetic text generators, edge-case data and shared helpers for corpus tests."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_given_0",
        "_struct",
        "_salt",
        "row",
        "row_key",
        "text_key",
        "words",
        "node",
        "draw",
    ),
    *(
        "bucket",
        "seed",
        "suffix",
        "fit",
        "tokens",
        "offset",
        "count",
        "a.b",
        "back`tick",
    ),
)


def split_into_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def generate_text(n_words, seed):
    """Generate text of random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def replace_words(text, positions, seed):
    words = text.split(" ")
    for position, word in zip(
        positions, generate_text(len(positions), f"new {seed}").split()
    ):
        words[position] = word
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one two",
    "\x00 \x00\x00 a\x00b \x1c \x85 \xa0 \u2028 x",
    "İstanbul ΟΔΟΣ Straße e\u0301 😀😀 中文没有空格 \U0010ffff",
    "word " * 3000,
    "x" * 50_000,
    "line one\nline one\n\n \n \nline one\r\nline two\nline one",
    generate_text(40, "twice"),
    generate_text(40, "twice"),
    generate_text(60_000, "very long"),
]


def create_documents_df(spark, texts, ids=None, sources=("web",)):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[index % len(sources)],
            None if text is None else len(text),
        )
        for index, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df, *output_columns):
    """Add pass-through columns, plus uppercase output columns that the operator must overwrite."""
    column_names = [*CONFLICTING_COLUMN_NAMES, *map(str.upper, output_columns)]
    return df.select("*", *[lit("mine").alias(name) for name in column_names])


def assert_passes_columns_through(operator, df, *output_columns):
    """Assert the operator preserves unrelated columns, overwrites its own and handles empty input."""
    input_df = with_conflicting_columns(df, *output_columns)
    result_df = operator(input_df)
    assert result_df.columns == [
        *df.columns,
        *CONFLICTING_COLUMN_NAMES,
        *output_columns,
    ]
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
    empty_df = operator(input_df.limit(0))
    assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()

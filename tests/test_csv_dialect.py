"""Fuzz the CSV dialect with random text: files and archived lines must parse identically."""

import csv
import random
import re

import pytest
from tests.support import assert_same_rows
from tidyload.sources.csv_files import CsvLocation

COLUMNS = ["a", "b", "c"]
ALPHABET = 'xé😀,,,"""  \t\\#\'\u00a0\ufeff\u2028\x00\x1a'

# Match lines where only a comma may follow a closing quote; CSV parsers disagree on the rest.
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",][^,]*|)'
WELL_DEFINED_LINE_PATTERN = re.compile(
    rf'(?:{_FIELD_PATTERN},)*(?:{_FIELD_PATTERN}|"(?:[^"]|"")*)'
)
FILE_READER_QUIRKS_PATTERN = re.compile(r'(?:.*,)?"|[\x00- ]+')


def random_text(rng, length_limit):
    return "".join(rng.choices(ALPHABET, k=rng.randrange(length_limit)))


def test_random_values_round_trip_through_landing(spark, tmp_path):
    rng = random.Random(0)
    rows = [tuple(random_text(rng, 5) or None for _ in COLUMNS) for _ in range(5000)]
    landing = CsvLocation(str(tmp_path / "landing"))
    landing.land(spark.createDataFrame(rows, "a string, b string, c string"))
    assert_same_rows(landing.read(spark, COLUMNS), rows)


def random_lines():
    rng = random.Random(0)
    return list(
        filter(
            WELL_DEFINED_LINE_PATTERN.fullmatch,
            [random_text(rng, 12) for _ in range(9000)],
        )
    )


def parse_with_python_csv(lines):
    records = [next(csv.reader([line])) for line in lines if line.strip(" \t")]
    return [
        tuple(field or None for field in [*record, "", ""][:3]) for record in records
    ]


def read_as_file(spark, path, lines):
    path.write_text("\n".join(["header", *lines]), encoding="utf-8")
    return CsvLocation(str(path)).read(spark, COLUMNS)


def test_file_reader_matches_python_csv(spark, tmp_path):
    lines = [
        line
        for line in random_lines()
        if not FILE_READER_QUIRKS_PATTERN.fullmatch(line)
    ]
    assert_same_rows(
        read_as_file(spark, tmp_path / "a.csv", lines), parse_with_python_csv(lines)
    )


def test_file_reader_handles_very_wide_rows(spark, tmp_path):
    df = read_as_file(spark, tmp_path / "a.csv", ["x" + "," * 100_000])
    assert_same_rows(df, [("x", None, None)])

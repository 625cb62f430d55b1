"""Audit uploads for malformed files, duplicate content and changes between versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    size,
    struct,
    transform,
    trim,
    when,
)

from tidyload.functions.csv_fields import is_blank, split_fields
from tidyload.functions.hashing import fingerprint
from tidyload.functions.text import ascii_upper
from tidyload.operators.cleaner import CleaningSpec, repair_and_require_keys
from tidyload.operators.comparison import compare_presence_by_side
from tidyload.operators.frames import stack
from tidyload.operators.lookup import lookup_join
from tidyload.operators.ordering import add_running_total, add_lag
from tidyload.scratch import materialize
from tidyload.uploads.reading import header_fields, read_by_position


def audit_structure(
    uploads: DataFrame, lines: DataFrame, header: Sequence[str]
) -> DataFrame:
    """Count each upload's blank, data, short and long lines, and compare its header to ``header``.

    A single pass counts all lines and finds the header, which is then subtracted from the counts.
    """
    text = col("line_text")
    n_fields = col("n_fields")
    field_counts = lines.withColumn(
        "n_fields", when(~is_blank(text), size(split_fields(text)))
    )
    upload_stats = field_counts.groupBy("upload_id").agg(
        count_if(n_fields.isNull()).alias("blank_lines"),
        count(n_fields).alias("filled"),
        count_if(n_fields < len(header)).alias("short"),
        count_if(n_fields > len(header)).alias("long"),
        min_by(text, when(n_fields.isNotNull(), col("line_no"))).alias("header"),
    )
    header_width = array_size(split_fields(col("header")))
    actual_header = transform(
        header_fields(col("header")), lambda x: ascii_upper(trim(x))
    )
    audits = upload_stats.select(
        "upload_id",
        "blank_lines",
        greatest(col("filled") - 1, lit(0)).alias("data_lines"),
        (col("short") - (header_width < len(header)).cast("int")).alias("short_lines"),
        (col("long") - (header_width > len(header)).cast("int")).alias("long_lines"),
        (actual_header == lit([name.upper() for name in header])).alias("header_ok"),
    )
    return (
        uploads.select("upload_id")
        .join(audits, "upload_id", "left")
        .fillna(0)
        .fillna(False)
    )


def find_duplicate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each duplicate upload (same lines in the same order) with its earliest occurrence."""
    fingerprinted = materialize(
        uploads.join(_compute_content_fingerprints(lines), "upload_id")
    )
    content_keys = ["n_lines", "high", "low"]
    earliest = F.min(struct("uploaded_at", "upload_id", "object_key"))
    originals = (
        fingerprinted.groupBy(*content_keys)
        .agg(earliest.alias("original"), count("*").alias("n_uploads"))
        .filter(col("n_uploads") > 1)
    )
    return (
        lookup_join(fingerprinted, originals, content_keys, "inner")
        .filter(col("upload_id") != col("original.upload_id"))
        .select(
            "upload_id",
            col("original.upload_id").alias("original_upload_id"),
            (col("object_key") == col("original.object_key")).alias("same_key"),
            "n_lines",
        )
    )


def diff_versions(
    uploads: DataFrame, lines: DataFrame, spec: CleaningSpec
) -> DataFrame:
    """Count the clean rows added, removed and kept between consecutive uploads of an object key."""
    order_by = ["uploaded_at", "upload_id"]
    versions = uploads.select("object_key", *order_by)
    versions = add_lag(
        versions, ["object_key"], order_by, "upload_id", "previous_upload_id"
    )
    version_pairs = materialize(
        versions.select("upload_id", "previous_upload_id").dropna()
    )

    # An upload is the right side of its own diff and the left side of the next version's diff.
    new_id = col("upload_id")
    previous_id = col("previous_upload_id")
    diff_sides = stack(
        version_pairs,
        [
            {"upload_id": previous_id, "step": new_id, "is_left": lit(True)},
            {"upload_id": new_id, "step": new_id, "is_left": lit(False)},
        ],
    )
    tagged_lines = lookup_join(lines, diff_sides, ["upload_id"], "inner")
    raw = read_by_position(tagged_lines, spec.raw_names, keep=["step", "is_left"])
    diff = compare_presence_by_side(
        repair_and_require_keys(raw, spec, keep=["step", "is_left"])
    )
    in_previous = col("in_left")
    in_new = col("in_right")
    counts = diff.groupBy(col("step").alias("upload_id")).agg(
        count_if(~in_previous).alias("added_rows"),
        count_if(~in_new).alias("removed_rows"),
        count_if(in_previous & in_new).alias("kept_rows"),
    )
    return version_pairs.join(counts, "upload_id", "left").fillna(0)


def _compute_content_fingerprints(lines: DataFrame) -> DataFrame:
    """Hash each line with its position and combine with XOR, which allows partial aggregation.

    Positions are recomputed because line numbers may start at any value and have gaps.
    """
    hashed = lines.select(
        "upload_id", "line_no", fingerprint("line_text").alias("line")
    )
    numbered = add_running_total(hashed, ["upload_id"], ["line_no"], lit(1))
    positional_hash = fingerprint("running", "line")
    return numbered.groupBy("upload_id").agg(
        count("*").alias("n_lines"),
        bit_xor(positional_hash["high"]).alias("high"),
        bit_xor(positional_hash["low"]).alias("low"),
    )

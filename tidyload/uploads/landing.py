"""Write uploaded files byte for byte to their object keys in the landing bucket.

Spark's writers choose their own file names and cannot write an empty file, so tasks stream the
objects through PyArrow instead. Each object is written by a single task, which holds at most one
batch of it in memory.
"""

import hashlib
import itertools
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from tidyload.operators.lookup import Lookup
from tidyload.scratch import materialize
from tidyload.sources import filesystem
from tidyload.sources.object_store import Bucket
from tidyload.uploads.reading import current_uploads

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECEIPT_SCHEMA = "object_key string, upload_id bigint, n_bytes bigint, sha256 string"
_READ_CHUNK_BYTES = 2**22


def land_objects(uploads: DataFrame, lines: DataFrame, bucket: Bucket) -> DataFrame:
    """Overwrite each object with its current upload, and read back its size and SHA-256.

    Every line ends in a line feed, and an upload with no lines produces an empty object. Objects
    under other keys are untouched, and task retries are idempotent.
    """
    current = Lookup(current_uploads(uploads), ["upload_id"])
    content = concat("line_text", lit("\n")).cast("binary").alias("content")
    chunks = (
        current.join(lines, "inner")
        .select("object_key", "upload_id", "line_no", content)
        .union(current.table.select("object_key", "upload_id", lit(0), lit(b"")))
    )
    options = bucket.client_options
    root = (
        bucket.name
        if options
        else filesystem.qualify_path(lines.sparkSession, bucket.name)
    )
    ordered = chunks.repartition("upload_id").sortWithinPartitions(
        "upload_id", "line_no"
    )
    return materialize(
        ordered.mapInArrow(partial(_write_objects, root, options), _RECEIPT_SCHEMA)
    )


def key_to_file_name(key: str) -> str:
    """Return a safe, unique file name, even for keys such as ``..``, or ``a`` and ``a/b``."""
    return (
        f"{hashlib.sha256(key.encode()).hexdigest()[:32]}-{quote(key, safe='')[-150:]}"
    )


def _write_objects(
    root: str, client_options: dict[str, str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if client_options:
        arrow_fs = fs.S3FileSystem(**client_options)
    else:
        arrow_fs, root = fs.FileSystem.from_uri(quote(root, safe="/:"))
        arrow_fs.create_dir(root)
    for (key, upload_id), chunks in itertools.groupby(
        _iter_object_chunks(batches), lambda x: x[:2]
    ):
        path = f"{root}/{key if client_options else key_to_file_name(key)}"
        with arrow_fs.open_output_stream(path, compression=None) as output_stream:
            output_stream.writelines(content for _, _, content in chunks)
        digest, n_bytes = hashlib.sha256(), 0
        with arrow_fs.open_input_stream(path, compression=None) as input_stream:
            while block := input_stream.read(_READ_CHUNK_BYTES):
                digest.update(block)
                n_bytes += len(block)
        receipt = {"object_key": key, "upload_id": upload_id, "n_bytes": n_bytes}
        yield pa.RecordBatch.from_pylist([{**receipt, "sha256": digest.hexdigest()}])


def _iter_object_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the object key, upload ID and bytes for each upload's consecutive rows in a batch."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["upload_id"]).run_ends.to_pylist()
        for start, end in itertools.pairwise([0, *run_ends]):
            content = b"".join(batch["content"][start:end].to_pylist())
            yield batch["object_key"][start].as_py(), batch["upload_id"][
                start
            ].as_py(), content

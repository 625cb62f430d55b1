"""Apply vectorized functions to text columns in chunks of bounded size."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from tidyload.llm.columns import null_to_empty

CHUNK_BYTES = 2**18


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: nulls become empty and invalid bytes become U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts. Each may exceed ``chunk_bytes`` by less than its first text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` in an Arrow UDF to chunks of whole texts sanitized by ``to_valid_utf8``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, from_arrow_type(result_type))(to_valid_utf8(text))

"""Exact token counts for byte-pair encoding (BPE) tokenizers.

Texts are split into pieces at spaces, and only pieces missing from the task's cache are tokenized.
Their pre-tokens are merged in a single vectorized array, each on its own lowest-ranked pair; see
``merging``.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tidyload.llm.batches import map_text_chunks
from tidyload.llm.columns import with_struct_fields
from tidyload.llm.vocabularies import BYTE_LEVEL_PATTERN, Vocabulary, read_vocabulary
from tidyload.llm.words import lengths_to_offsets, sum_segments

_CHUNK_BYTES = 2**22
_PIECES_PER_BATCH = 2**15
_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 40

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    split_pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, matching the tokenizer's native library.

    ``tokenizer_file`` must define a BPE tokenizer that splits at spaces: a ``tokenizers`` ``.json``
    file, a ``sentencepiece`` ``.model`` file, or a ``.tiktoken`` ranks file, which uses
    ``split_pattern``. It is read on the driver only, from ``tokenizer_dir``, which defaults to the
    ``TOKENIZER_DIR`` environment variable. No tokens are added or truncated. A special token in the
    text counts as a single token with a JSON tokenizer, and as ordinary text with the other formats.

    Null or empty text has zero tokens. Rows are counted independently and in full. An existing
    ``n_tokens`` column is overwritten.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    counter = TokenCounter(read_vocabulary(path, split_pattern))
    n_tokens = map_text_chunks("text", counter.count, pa.int64(), _CHUNK_BYTES)
    return with_struct_fields(docs, struct(n_tokens.alias("n_tokens")))


class TokenCounter:
    """Counts tokens using a vocabulary and a bounded per-task cache of counts by piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pieces, offsets = _split_at_spaces(self._vocabulary.prepare(texts))
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_pylist()
        counts = np.array(
            [self._known.get(piece, -1) for piece in distinct_pieces], np.int64
        )
        uncached_indices = np.flatnonzero(counts < 0)
        for start in range(0, len(uncached_indices), _PIECES_PER_BATCH):
            batch_indices = uncached_indices[start : start + _PIECES_PER_BATCH]
            batch_pieces = [distinct_pieces[i] for i in batch_indices.tolist()]
            counts[batch_indices] = self._vocabulary.count(batch_pieces)
            self._remember(batch_pieces, counts[batch_indices].tolist())
        return pa.array(sum_segments(counts[encoded.indices.to_numpy()], offsets))

    def _remember(self, pieces: list[str], counts: list[int]) -> None:
        if len(self._known) < _MAX_CACHED_PIECES:
            entries = zip(pieces, counts)
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
            )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space not preceded by whitespace; return the pieces and per-text offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    # Pad with two spaces, which are not part of any text, so a two-byte lookbehind stays in bounds.
    padded = b"  " + b"".join(encoded)
    text_offsets = 2 + lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
    data = np.frombuffer(padded, np.uint8)
    space_offsets = 2 + np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" ")))
    preceding_bytes = (
        data[space_offsets - 2].astype(np.int32) << 8 | data[space_offsets - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        space_offsets[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)

"""Detect benchmark contamination in training texts, tolerating a few word substitutions.

Words are case-insensitive runs of letters and digits. A spaced seed hashes the words at the 1
positions of a fixed mask, so a substitution at a 0 position does not affect it. The masks are
validated to be lossless: wherever the substitutions fall in a window, at least one seed still
matches. See Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).

Text seeds are joined to benchmark seeds, and each candidate match is verified against its context.
A size-bounded Bloom filter drops nearly all non-matching seeds in the task that generates them.
"""

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidyload.functions.hashing import fingerprint
from tidyload.llm.batches import iter_chunk_slices, to_valid_utf8
from tidyload.llm.columns import restore_columns, stash_columns
from tidyload.llm.words import Words, letters_alphabet
from tidyload.operators.frames import add_pushdown_barrier
from tidyload.operators.lookup import Lookup, lookup_join

_BLOOM_PROBES = 4
_BLOOM_BITS_PER_SEED = 128
_MAX_BLOOM_BITS = 2**28

_SEEDS_PER_BATCH = 2**15
_SEED_COLUMNS = pa.schema(
    {
        "seed": pa.int64(),
        "context": pa.list_(pa.int64()),
        "n_words": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

_SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a text to a benchmark item.

    A text matches if it contains ``window`` consecutive words of the item, with at most
    ``substitutions`` of them replaced. A shorter item must match in full, allowing only as many
    substitutions as the masks are guaranteed to tolerate. Items shorter than every mask are too
    generic to count as contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1[01]*1", mask) for mask in self.masks):
            raise ValueError(
                "a mask is made of ones and zeros, and begins and ends with a one"
            )
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError(
                "the window must be as long as every mask, and 32 words at most"
            )
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"the masks can miss {self.substitutions} substitutions in a window"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the most substitutions in ``length`` words that always leave a seed intact.

        The result is capped at ``substitutions``.
        """
        seeds = [
            int(mask, 2) << i
            for mask in self.masks
            for i in range(length - len(mask) + 1)
        ]
        position_bits = [1 << i for i in range(length)]
        for n_substitutions in range(1, self.substitutions + 1):
            for changed_bits in map(
                sum, itertools.combinations(position_bits, n_substitutions)
            ):
                if all(seed & changed_bits for seed in seeds):
                    return n_substitutions - 1
        return self.substitutions


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag rows of ``docs`` whose ``text`` matches a ``benchmark`` item (``item_id``, ``text``).

    Adds a boolean ``contaminated`` column. Contaminated rows also get ``leaked_item`` (the smallest
    matching item ID), ``matching_words`` (the match count of the best window), and ``leak_start``
    and ``leak_end`` (code point offsets spanning all verified seeds). These are null in other rows.

    Null and empty texts on either side never match. Each row is evaluated on its own text,
    regardless of its ID. Existing columns with the output names are overwritten.
    """
    lookup = _build_seed_lookup(benchmark, rule)
    texts = docs.select(fingerprint("text").alias("text_key"), "text")
    candidates = lookup.join(
        _extract_seeds(texts, "text_key", rule, _build_bloom_filter(lookup)), "inner"
    )
    matches = (
        _with_matching_words(candidates, rule)
        .where(col("matching_words") >= col("needed_words"))
        .groupBy("text_key")
        .agg(
            F.min("item_id").alias("leaked_item"),
            F.max("matching_words").alias("matching_words"),
            F.min("start").alias("leak_start"),
            F.max("end").alias("leak_end"),
        )
    )
    flagged = lookup_join(
        stash_columns(docs, text_key=fingerprint("text")), matches, ["text_key"]
    )
    flagged = flagged.withColumn("contaminated", col("matching_words").isNotNull())
    return restore_columns(
        flagged, docs, "contaminated", *matches.drop("text_key").columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contaminated``, preserving the input columns."""
    flagged = flag_contaminated(
        docs.select("text", struct("*").alias("row")), benchmark, rule
    )
    return flagged.where(~col("contaminated")).select("row.*")


def _build_seed_lookup(benchmark: DataFrame, rule: OverlapRule) -> Lookup:
    """Build the benchmark seed lookup table.

    Seeds are deduplicated per context, so text shared by many items is verified only once.
    """
    seeds = _extract_seeds(
        benchmark, "item_id", rule, lambda seeds: np.arange(len(seeds))
    )
    min_matches = lit(
        [length - rule.tolerance(length) for length in range(rule.window + 1)]
    )
    grouped = seeds.groupBy(
        "seed",
        col("context").alias("item_context"),
        min_matches[least("n_words", lit(rule.window))].alias("needed_words"),
    )
    return Lookup(
        grouped.agg(F.min("item_id").alias("item_id")), ["seed"], n_seeds=count("*")
    )


def _extract_seeds(
    df: DataFrame, key_col: str, rule: OverlapRule, seed_filter: _SeedFilter
) -> DataFrame:
    """Return one row per seed that passes ``seed_filter``, with its context word hashes."""
    alphabet = letters_alphabet()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = Words.split(batch["text"][chunk], alphabet)
                for text_indices, seeds in _iter_seed_batches(words, rule, seed_filter):
                    yield seeds.append_column(
                        key_col, batch[key_col][chunk].take(text_indices)
                    )

    texts = df.select(key_col, to_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        extract_partition, from_arrow_schema(_SEED_COLUMNS).add(texts.schema[key_col])
    )


def _iter_seed_batches(
    words: Words, rule: OverlapRule, seed_filter: _SeedFilter
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for mask_index, mask in enumerate(rule.masks):
        seeds = words.patterns(
            [i for i, bit in enumerate(mask) if bit == "1"], seed=mask_index
        )
        candidates = seed_filter(seeds)
        candidates = candidates[words.n_to_end[candidates] >= len(mask)]
        for batch_start in range(0, len(candidates), _SEEDS_PER_BATCH):
            positions = candidates[batch_start : batch_start + _SEEDS_PER_BATCH]
            columns = [
                seeds[positions].view(np.int64),
                _extract_contexts(words, positions, rule),
                np.diff(words.offsets)[words.text_numbers[positions]],
                words.starts[positions],
                words.ends[positions + len(mask) - 1],
            ]
            yield words.text_numbers[positions], pa.record_batch(columns, _SEED_COLUMNS)


def _extract_contexts(
    words: Words, positions: np.ndarray, rule: OverlapRule
) -> pa.Array:
    """Return the context word hashes for each seed in ``positions``.

    A context spans every window that can contain the seed and is zero-padded outside its text.
    """
    indices = positions[:, None] + np.arange(-rule.margin, rule.window)
    text_indices = words.text_numbers[positions, None]
    in_bounds = (words.offsets[text_indices] <= indices) & (
        indices < words.offsets[text_indices + 1]
    )
    hashes = words.hashes.take(indices, mode="clip") * in_bounds
    offsets = np.arange(len(positions) + 1) * indices.shape[1]
    return pa.ListArray.from_arrays(offsets, hashes.ravel().view(np.int64))


def _build_bloom_filter(lookup: Lookup) -> _SeedFilter:
    """Build a Bloom filter function that returns the indices of seeds possibly in the benchmark.

    The filter is capped at 32 MB. An oversized benchmark only raises the false positive rate, so
    more seeds reach the join.
    """
    target_bits = _BLOOM_BITS_PER_SEED * max(lookup.measures["n_seeds"], 1)
    n_bits = min(2 ** target_bits.bit_length(), _MAX_BLOOM_BITS)
    low = col("seed").bitwiseAND(2**32 - 1)
    high = shiftrightunsigned("seed", 32)
    probes = array([(low + probe * high) % n_bits for probe in range(_BLOOM_PROBES)])
    set_bits = (
        lookup.table.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[set_bits["cell"].to_numpy()] = set_bits["bits"].to_numpy()

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        indices = np.arange(len(seeds))
        for probe in range(_BLOOM_PROBES):
            bits = ((seeds + probe * (seeds >> 32)) & (n_bits - 1)).view(np.int64)
            passed = np.flatnonzero(bitset[bits >> 6] >> (bits & 63) & 1)
            indices, seeds = indices[passed], seeds[passed]
        return indices

    return filter_seeds


def _with_matching_words(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add ``matching_words``, the highest text-to-item match count of any window around the seed."""

    def match_bit(i: int) -> Column:
        word = col("context")[i]
        return ((word == col("item_context")[i]) & (word != 0)).cast("long")

    match_mask = sum(
        shiftleft(match_bit(i), i) for i in range(rule.margin + rule.window)
    )
    match_counts = [
        bit_count(shiftright("agreement", start).bitwiseAND(2**rule.window - 1))
        for start in range(rule.margin + 1)
    ]
    compared = candidates.withColumn("agreement", match_mask).drop(
        "context", "item_context"
    )
    scored = compared.withColumn("matching_words", array_max(array(match_counts)))
    return add_pushdown_barrier(scored, ["matching_words"])

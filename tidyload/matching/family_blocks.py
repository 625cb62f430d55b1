"""Partition-local blocking for resend detection, with each family processed by a single task.

A row belongs to up to 64 blocks in each of its groups. Building the blocks inside the task, one
batch at a time, avoids shuffling them.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_BATCH = 10_000


def pair_with_best_rows(members: DataFrame, details: Sequence[str]) -> DataFrame:
    """Pair each record (``copy``, ``row``) with the best one (``node``, ``sale``) per block.

    The ``members`` of a ``family`` must be contiguous within one partition. ``details`` lists the
    hash columns that split a group into blocks, each computed with a different seed.
    """
    pairs = members.selectExpr("node AS copy", "sale AS row", "node", "sale")
    return members.mapInArrow(partial(_generate_pairs, list(details)), pairs.schema)


def _generate_pairs(
    details: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_family(batches):
        is_dated, is_own_group, corruption, *hashes = [
            members[name].to_numpy()
            for name in ("is_dated", "is_own_group", "damage", *details)
        ]
        candidates = [
            _find_candidate_pairs(
                indices,
                members[key].to_numpy(),
                is_query,
                is_own_group,
                corruption,
                hashes,
            )
            for indices, key, is_query in [
                (np.flatnonzero(is_dated), "family_day", is_dated),
                (np.arange(len(members)), "family", ~is_dated),
            ]
        ]
        pairs = np.unique(np.concatenate(candidates))
        sales = members.select(["node", "sale"])
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            copy_idx, peer_idx = np.divmod(
                pairs[start : start + _PAIRS_PER_BATCH], len(members)
            )
            columns = [*sales.take(copy_idx).columns, *sales.take(peer_idx).columns]
            yield from pa.table(
                columns, names=["copy", "row", "node", "sale"]
            ).to_batches()


def _rebatch_by_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign batch boundaries so that no family is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        family = batch["family"].to_numpy()
        if last_start := int(np.argmax(family == family[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_candidate_pairs(
    indices: np.ndarray,
    group_keys: np.ndarray,
    is_query: np.ndarray,
    is_own_group: np.ndarray,
    corruption: np.ndarray,
    hashes: list[np.ndarray],
) -> np.ndarray:
    """Pair the query rows among ``indices`` with less corrupted peers.

    Each pair of row indices is encoded as ``copy * len(group_keys) + peer``.
    """
    indices = indices[np.isin(group_keys[indices], group_keys[is_query])]
    # Sort so that the first row of every block is its best candidate.
    indices = indices[
        np.lexsort((corruption[indices], ~is_own_group[indices], group_keys[indices]))
    ]
    _, starts, sizes = np.unique(
        group_keys[indices], return_index=True, return_counts=True
    )
    first_in_group = np.repeat(indices[starts], sizes)
    diff_mask = sum(
        (h[indices] != h[first_in_group]) * 2**bit for bit, h in enumerate(hashes)
    )
    varying_mask = np.repeat(
        np.bitwise_or.reduceat(diff_mask, starts) * (sizes > 2), sizes
    )
    pairs = []
    for subset in range(2 ** len(hashes)):
        idx = indices[varying_mask & subset == subset]
        block_keys = group_keys[idx] + sum(
            h[idx] for bit, h in enumerate(hashes) if subset & 2**bit
        )
        _, first_in_block, block_ids = np.unique(
            block_keys, return_index=True, return_inverse=True
        )
        best = idx[first_in_block][block_ids]
        is_better = (
            is_query[idx] & is_own_group[best] & (corruption[best] < corruption[idx])
        )
        pairs.append(idx[is_better] * len(group_keys) + best[is_better])
    return np.concatenate(pairs)

"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens.

Pre-tokens are concatenated into one symbol array. In each iteration, every pre-token merges all
occurrences of its lowest-ranked pair, and pre-tokens with no mergeable pair leave the active set.
The symbols left after merging are the tokens.
"""

from collections.abc import Sequence

import numpy as np

from tidyload.llm.words import lengths_to_offsets


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left, right, merged) symbol rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        self.no_rank = len(merges)
        self.merged = merges[:, 2]
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self.merged, np.arange(len(merges)))
        if (creation_ranks[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("a merge must rank after those that make its two parts")
        pairs = np.append(merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]

    @classmethod
    def of_tokens(cls, tokens: Sequence[str] | Sequence[bytes]) -> "MergeTable":
        """Build a rule for each split of a token into two earlier ones. Symbols are token indices."""
        symbols, merges = {}, []
        for symbol, token in enumerate(tokens):
            splits = ((token[:i], token[i:]) for i in range(1, len(token)))
            valid_splits = ((a, b) for a, b in splits if a in symbols and b in symbols)
            merges += [(symbols[a], symbols[b], symbol) for a, b in valid_splits]
            symbols[token] = symbol
        return cls(np.array(merges, np.int64).reshape(-1, 3))

    def count_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Fully merge concatenated sequences of the given ``lengths`` and return the new lengths."""
        counts = lengths.copy()
        active = np.flatnonzero(lengths)
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths[active]) - 1] = True
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, is_last)
        while len(active):
            lengths = counts[active]
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks < self.no_rank
            keep_mask = np.repeat(has_merge, lengths)
            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            counts[active] -= np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            active = active[has_merge]

            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions], is_last[positions], keep_mask[positions + 1] = (
                True,
                is_last[positions + 1],
                False,
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            positions = np.flatnonzero(is_merged[keep_mask])
            symbols[positions] = self.merged[ranks[positions]]
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._ranks_at(changed, symbols, is_last)
        return counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the symbol at each position with the next in its sequence."""
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        pair_indices = np.searchsorted(self._pairs, pairs)
        can_merge = (self._pairs[pair_indices] == pairs) & ~is_last[positions]
        return np.where(can_merge, self._ranks[pair_indices], self.no_rank)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]

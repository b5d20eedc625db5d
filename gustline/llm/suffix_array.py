"""A suffix array over one shard of word ids, with vectorized search for many query suffixes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from gustline.llm.words import sizes_to_offsets

# Word ids are positive. BOUNDARY ends each indexed text; NO_WORD ends each query text and represents unknown words.
BOUNDARY, NO_WORD = 0, -1

# Approximate number of occurrences processed per batch.
_OCCURRENCE_BATCH_SIZE = 2**20


class SuffixArray:
    """A suffix array sorted by at least the first `depth` words of each suffix. `words` must end in `BOUNDARY`."""

    def __init__(self, words: np.ndarray, depth: int):
        self._words = words
        self.order = self._sort(depth)

    def _sort(self, depth: int) -> np.ndarray:
        """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only those that are still tied."""
        order = np.arange(len(self._words))
        ranks = self._words.astype(np.int64)
        tied, prefix_length = order.copy(), 1
        while len(tied) and prefix_length < max(depth, 2):
            suffixes = order[tied]
            keys = ranks[suffixes] << 32 | ranks.take(
                suffixes + prefix_length, mode="clip"
            )
            key_order = np.argsort(keys)
            order[tied] = suffixes = suffixes[key_order]
            is_group_start = np.diff(keys[key_order], prepend=-1) != 0
            ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length *= 2
        return order

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each suffix array range for the first suffix whose word at `offset` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_less = self._words[self.order[middle] + offset] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low

    def _ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches the first `lengths` words of each query suffix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (offset < lengths))
            targets = query[starts[active] + offset]
            low[active] = self._first_from(low[active], high[active], offset, targets)
            high[active] = self._first_from(
                low[active], high[active], offset, targets + 1
            )
        return low, high

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield maximal exact matches in batches of (query starts, shard starts, lengths).

        Each query suffix in `starts` must match at least its `min_lengths` words, which must not exceed `depth`.
        """
        low, high = self._ranges(query, starts, min_lengths)
        matched = np.flatnonzero(low < high)
        batch_ids = (
            sizes_to_offsets(high[matched] - low[matched])[:-1]
            // _OCCURRENCE_BATCH_SIZE
        )
        for batch_start, batch_end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(matched)]
        ):
            counts = (
                high[matched[batch_start:batch_end]]
                - low[matched[batch_start:batch_end]]
            )
            suffixes = np.repeat(matched[batch_start:batch_end], counts)
            shard_starts = self.order[
                low[suffixes]
                + np.arange(len(suffixes))
                - np.repeat(sizes_to_offsets(counts)[:-1], counts)
            ]
            # A match that extends to the left is already covered by the previous suffix's match.
            is_left_maximal = (
                self._words[shard_starts - 1] != query[starts[suffixes] - 1]
            )
            shard_starts = shard_starts[is_left_maximal]
            query_starts = starts[suffixes[is_left_maximal]]
            lengths = min_lengths[suffixes[is_left_maximal]]
            active = np.arange(len(shard_starts))
            while len(active):
                offsets = lengths[active]
                active = active[
                    self._words[shard_starts[active] + offsets]
                    == query[query_starts[active] + offsets]
                ]
                lengths[active] += 1
            yield query_starts, shard_starts, lengths

"""Suffix array construction by prefix doubling for the strings in one shard."""

import numpy as np

from clinimart.llm.arrays import run_start_mask


class SuffixArray:
    """Generalized suffix array over multiple strings. Suffixes do not cross string boundaries.

    ``order`` holds the suffix positions in sorted order. ``rank`` holds each position's 1-based
    rank, with equal suffixes sharing a rank. Symbols must be reasonably small non-negative integers.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        size = len(symbols)
        self._room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
        self._levels = self._packed_prefixes(symbols)
        self.order = np.arange(size)
        self.rank = np.zeros(size, np.int32)
        keys = self._levels.pop()
        width = 1 << len(self._levels)
        unresolved = np.arange(size)
        while True:
            key_order = np.argsort(keys)
            positions = self.order[unresolved][key_order]
            is_run_start = run_start_mask(keys[key_order])
            self.order[unresolved] = positions
            self.rank = self.rank.copy()
            self.rank[positions] = (
                np.maximum.accumulate(np.where(is_run_start, unresolved, 0)) + 1
            )
            self._levels.append(self.rank)
            is_tied = ~(is_run_start & np.roll(is_run_start, -1)) & (
                self._room[positions] >= width
            )
            unresolved = unresolved[is_tied]
            positions = positions[is_tied]
            if not len(unresolved):
                return
            next_rank = self.rank.take(positions + width, mode="clip") * (
                self._room[positions] > width
            )
            keys = self.rank[positions].astype(np.int64) * (size + 1) + next_rank
            width *= 2

    def _packed_prefixes(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Pack the first 1, 2, 4, ... symbols of each suffix into keys, while they fit in int64."""
        dense_ranks = np.cumsum(np.bincount(symbols, minlength=1) > 0)
        levels = [dense_ranks[symbols]]
        radix = int(dense_ranks[-1]) + 1
        width = 1
        while radix**2 < 2**63 and width < len(symbols):
            keys = levels[-1]
            levels.append(keys * radix + np.roll(keys, -width) * (self._room > width))
            levels[-2] = keys.astype(np.min_scalar_type(radix))
            radix, width = radix**2, width * 2
        return levels

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffix positions."""
        max_lcp = np.minimum(self._room[left], self._room[right])
        lcp = np.zeros(len(left), np.int64)
        for level, keys in reversed(list(enumerate(self._levels))):
            is_match = keys.take(left + lcp, mode="clip") == keys.take(
                right + lcp, mode="clip"
            )
            lcp += (is_match & (lcp + (1 << level) <= max_lcp)) * (1 << level)
        return lcp

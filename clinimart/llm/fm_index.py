"""Per-shard FM-index with matching statistics via backward search (Ohlebusch et al., 2010).

The text is not stored; its Burrows-Wheeler transform is kept in a bit-packed wavelet tree.
All searches in a shard advance in lockstep, so each step takes only a few vectorized operations.
"""

import numpy as np

from clinimart.llm.suffixes import SuffixArray

TERMINATOR = 0
MIN_BLOCK_SIZE = 16


class WaveletTree:
    """A wavelet tree stored level by level (a wavelet matrix), least significant bit first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
            words = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words)
            word_ranks = np.cumsum(popcounts, dtype=np.int64) - popcounts
            self._levels.append((words, word_ranks, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_place(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count of smaller symbols plus occurrences before the index."""
        masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for level, (words, word_ranks, n_zeros) in enumerate(self._levels):
            word_idx = indices >> 6
            rank1 = word_ranks[word_idx] + np.bitwise_count(
                words[word_idx] & masks[indices & 63]
            )
            indices = np.where(
                symbols & (1 << level) != 0, n_zeros + rank1, indices - rank1
            )
        return indices * (symbols >> len(self._levels) == 0)


class RangeMinimumQuery:
    """Answers minimum queries over non-empty ranges, using about twice the input's memory.

    Both ends of a range are scanned directly. The full blocks between them are looked up in a
    sparse table of block minima.
    """

    def __init__(self, values: np.ndarray):
        self._values = values
        block_minima = np.minimum.reduceat(
            values, np.arange(0, len(values), MIN_BLOCK_SIZE)
        )
        self._table = np.tile(block_minima, (len(block_minima).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_level = self._table[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        minima = np.minimum(self._values[starts], self._values[ends - 1])
        wide_idx = np.flatnonzero(ends - starts > 2)
        first = starts[wide_idx]
        last = ends[wide_idx] - 1
        steps = np.arange(MIN_BLOCK_SIZE)[:, None]
        edge_idx = np.vstack(
            [np.minimum(first + steps, last), np.maximum(last - steps, first)]
        )
        minima[wide_idx] = self._values[edge_idx].min(axis=0)

        wide_idx = np.flatnonzero(ends - starts > 2 * MIN_BLOCK_SIZE)
        first = starts[wide_idx] // MIN_BLOCK_SIZE + 1
        stop = ends[wide_idx] // MIN_BLOCK_SIZE
        level = np.frexp(stop - first)[1] - 1
        inner_min = np.minimum(
            self._table[level, first], self._table[level, stop - (1 << level)]
        )
        minima[wide_idx] = np.minimum(minima[wide_idx], inner_min)
        return minima


class FmIndex:
    """An FM-index over strings of positive symbols, each with an owner ID such as a document ID."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], TERMINATOR)
        offsets = offsets + np.arange(len(offsets))
        suffix_array = SuffixArray(text, offsets)
        order = suffix_array.order
        self._size = len(text)
        self._transform = WaveletTree(text[order - 1])
        self._owners, ranks = np.unique(owner_ids, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(owner_ids)))
        self._first_owner = RangeMinimumQuery(np.repeat(ranks, np.diff(offsets))[order])
        lcp = np.pad(suffix_array.common_prefix(order[:-1], order[1:]), 1)
        self._depth = lcp.astype(np.min_scalar_type(lcp.max()))
        self._enclosing = np.stack(
            [_previous_smaller(lcp), self._size - _previous_smaller(lcp[::-1])[::-1]]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query strings.

        Query ``i`` is matched only against strings with an owner ID less than ``owner_limits[i]``.
        Each query is scanned backwards. A match is extended by one symbol while it occurs in an
        eligible string; otherwise it falls back to its longest prefix with more occurrences
        (the parent LCP interval).
        """
        lengths = np.zeros(len(symbols), np.int64)
        starts, cursor = offsets[:-1], offsets[1:] - 1
        owner_limits = np.searchsorted(self._owners, owner_limits)
        intervals = np.tile([[0], [self._size]], len(starts))
        match_len = np.zeros(len(starts), np.int64)
        while (active := cursor >= starts).any():
            starts = starts[active]
            cursor = cursor[active]
            owner_limits = owner_limits[active]
            intervals = intervals[:, active]
            match_len = match_len[active]
            candidates = self._transform.sorted_place(symbols[cursor], intervals)
            extends = candidates[0] < candidates[1]
            extends[extends] = (
                self._first_owner.of(*candidates[:, extends]) < owner_limits[extends]
            )
            advances = extends | (match_len == 0)
            boundary = np.where(
                self._depth[intervals[0]] >= self._depth[intervals[1]], *intervals
            )
            intervals = np.where(extends, candidates, self._enclosing[:, boundary])
            match_len = np.where(extends, match_len + 1, self._depth[boundary])
            lengths[cursor[extends]] = match_len[extends]
            cursor = cursor - advances
        return lengths


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value.

    The first value must be zero. All zeros map to index 0.
    """
    previous = np.where(values > 0, np.arange(len(values)) - 1, 0).astype(np.int32)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous

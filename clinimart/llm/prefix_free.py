"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

Text is split into phrases wherever the rolling hash of a short byte window hits a trigger value;
adjacent phrases overlap on that trigger. A phrase suffix that ends in a trigger cannot be a proper
prefix of another, so text suffixes can be ordered by their phrase suffixes, with ties broken by
the subsequent phrases. Only the dictionary of distinct phrases and the parse are suffix-sorted,
and both are small for repetitive text.
"""

import numpy as np

from clinimart.llm.arrays import segment_ids_at, rolling_hashes
from clinimart.llm.batches import excerpts, flatten_bytes, to_numpy
from clinimart.llm.suffixes import SuffixArray

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 40


class PrefixFreeParse:
    """Prefix-free parse of non-empty byte strings, with suffix arrays for dictionary and parse."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        trigger_bytes: int = TRIGGER_BYTES,
        modulus: int = MEAN_PHRASE_BYTES,
    ):
        hits = np.flatnonzero(
            rolling_hashes(data, trigger_bytes) % np.uint64(modulus) == 0
        )
        triggers = hits[
            hits + trigger_bytes <= offsets[segment_ids_at(offsets, hits) + 1]
        ]
        self._edges = np.union1d(triggers, offsets)
        parse_offsets = np.searchsorted(self._edges, offsets)
        self._is_last = np.zeros(len(self._edges) - 1, bool)
        self._is_last[parse_offsets[1:] - 1] = True

        lengths = np.diff(self._edges) + np.where(self._is_last, 0, trigger_bytes)
        phrases = excerpts(data, self._edges[:-1], lengths).dictionary_encode()
        dictionary_data, dictionary_offsets = flatten_bytes(phrases.dictionary)
        self._entry = dictionary_offsets[to_numpy(phrases.indices)]
        self.dictionary = SuffixArray(dictionary_data, dictionary_offsets)
        self.parse = SuffixArray(self.dictionary.rank[self._entry], parse_offsets)

    def in_suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Sort text positions by suffix. Passing all positions yields the text's suffix array."""
        phrase_idx = segment_ids_at(self._edges, positions)
        dictionary_ranks = self.dictionary.rank[
            self._in_dictionary(positions, phrase_idx)
        ].astype(np.int64)
        parse_ranks = (
            self.parse.rank.take(phrase_idx + 1, mode="clip")
            * ~self._is_last[phrase_idx]
        )
        return positions[np.argsort(dictionary_ranks * len(self._edges) + parse_ranks)]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for pairs of suffix positions."""
        positions = np.stack([left, right])
        phrase_idx = segment_ids_at(self._edges, positions)
        dictionary_ranks = self.dictionary.rank[
            self._in_dictionary(positions, phrase_idx)
        ]
        can_extend = (dictionary_ranks[0] == dictionary_ranks[1]) & ~self._is_last[
            phrase_idx[0]
        ]
        # If the phrase suffixes match, skip subsequent equal phrases, stopping at the string's last.
        next_idx = phrase_idx[:, can_extend] + 1
        next_idx += self.parse.common_prefix(*next_idx)
        next_idx -= self._is_last[next_idx[0] - 1]
        phrase_idx[:, can_extend], positions[:, can_extend] = (
            next_idx,
            self._edges[next_idx],
        )
        phrase_lcp = self.dictionary.common_prefix(
            *self._in_dictionary(positions, phrase_idx)
        )
        return positions[0] - left + phrase_lcp

    def _in_dictionary(
        self, positions: np.ndarray, phrase_idx: np.ndarray
    ) -> np.ndarray:
        return self._entry[phrase_idx] + positions - self._edges[phrase_idx]

"""Split batches of text into words on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clinimart.llm.arrays import lengths_to_offsets
from clinimart.llm.batches import flatten_lists, to_list_array, combine_chunks, to_numpy


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch, so each distinct word is processed only once."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.ids]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return one space-separated string per sequence of word positions."""
        words = self.vocabulary.take(self.ids[positions]).cast(pa.string())
        return pc.binary_join(to_list_array(words, offsets), " ")


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(combine_chunks(texts)))
    return select_words(parts, offsets, to_numpy(pc.binary_length(parts)) > 0)


def select_words(
    parts: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> EncodedWords:
    encoded = parts.filter(mask).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, to_numpy(encoded.indices), lengths_to_offsets(mask)[offsets]
    )

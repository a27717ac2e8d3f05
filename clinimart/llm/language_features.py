"""Feature extraction for language identification: words and their character n-grams.

Words are lowercased runs of letters. Level 0 denotes whole words and level n denotes n-grams.
"""

from collections.abc import Iterable
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinimart.llm.arrays import segment_ids_at, window_starts
from clinimart.llm.batches import (
    excerpts,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    to_numpy,
)
from clinimart.llm.words import EncodedWords, select_words, split_words

WORD_LEVEL = 0


def backoff_order(levels: Iterable[int]) -> list[int]:
    """Sort the distinct levels for backoff: whole words first, then n-grams by decreasing n."""
    return sorted(set(levels), key=lambda level: (level != WORD_LEVEL, -level))


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase words.

    Splits on whitespace first, so the more expensive regex split runs once per distinct token.
    Tokens that are all ASCII letters after trimming punctuation and digits skip the regex.
    """
    tokens = split_words(pc.ascii_lower(texts))
    trimmed = pc.ascii_trim(pc.utf8_lower(tokens.vocabulary), punctuation + digits)
    is_alpha = to_numpy(pc.ascii_is_alpha(trimmed))
    ascii_words = trimmed.filter(is_alpha)
    parts, offsets = flatten_lists(
        pc.split_pattern_regex(trimmed.filter(~is_alpha), r"[^\pL\pM]+")
    )
    words = select_words(
        pa.concat_arrays([ascii_words, parts]),
        np.append(np.arange(len(ascii_words)), len(ascii_words) + offsets),
        np.append(
            np.ones(len(ascii_words), bool),
            to_numpy(pc.match_substring_regex(parts, r"\pL")),
        ),
    )
    indices = (
        np.where(is_alpha, np.cumsum(is_alpha), len(ascii_words) + np.cumsum(~is_alpha))
        - 1
    )
    word_ids = to_list_array(words.ids, words.bounds).take(indices[tokens.ids])
    offsets = to_numpy(word_ids.offsets)[tokens.bounds].astype(np.int64)
    return EncodedWords(words.vocabulary, to_numpy(word_ids.flatten()), offsets)


def word_counts(
    words: EncodedWords, groups: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Count occurrences of each (group, word) pair, given the group ID of each text."""
    n_groups = int(groups.max(initial=0)) + 1
    pair_keys = words.ids.astype(np.int64) * n_groups + np.repeat(
        groups, np.diff(words.bounds)
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    word_ids, group_ids = np.divmod(pair_keys, n_groups)
    return group_ids, words.vocabulary.take(word_ids), counts


def extract_features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features for one level and the index of each feature's source word.

    For levels 2 and above, words are padded with a space on both sides.
    """
    if level == WORD_LEVEL:
        return words, np.arange(len(words))
    padding = " " if level > 1 else ""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, words, padding, "")
    )
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    offsets = np.searchsorted(char_offsets, offsets)
    starts = window_starts(offsets, level)
    byte_starts = char_offsets[starts]
    byte_ends = char_offsets[starts + level]
    return excerpts(data, byte_starts, byte_ends - byte_starts).view(
        pa.string()
    ), segment_ids_at(offsets, starts)

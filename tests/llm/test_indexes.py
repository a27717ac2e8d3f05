"""Check the per-shard index structures against brute-force definitions."""

import pickle
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clinimart.llm import repeats
from clinimart.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    rolling_hashes,
    sliding_minima,
)
from clinimart.llm.fm_index import FmIndex, RangeMinimumQuery, WaveletTree
from clinimart.llm.prefix_free import PrefixFreeParse
from clinimart.llm.suffixes import SuffixArray
from tests.llm.brute_force import sliding_windows

thorough_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
motifs = st.lists(st.integers(1, 3), min_size=1, max_size=12)
strings = st.lists(
    st.builds(
        lambda motif, times, tail: motif * times + tail,
        motifs,
        st.integers(0, 6),
        motifs,
    ),
    min_size=1,
    max_size=5,
)


def flatten_texts(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(texts, []), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def all_suffixes(texts: list[list[int]]) -> list[list[int]]:
    return [text[start:] for text in texts for start in range(len(text))]


def assert_sorted_with_common_prefixes(order, common_prefix, suffixes) -> None:
    assert [suffixes[position] for position in order] == sorted(suffixes)
    for permuted in (np.roll(order, 1), order[::-1]):
        expected = [
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(order, permuted)
        ]
        assert common_prefix(order, permuted).tolist() == expected


@thorough_settings
@given(strings)
def test_suffix_array(texts):
    index = SuffixArray(*flatten_texts(texts * 2))
    assert_sorted_with_common_prefixes(
        index.order, index.common_prefix, all_suffixes(texts * 2)
    )


@thorough_settings
@given(strings, st.integers(1, 4), st.integers(1, 6))
def test_prefix_free_parse_recovers_suffix_order(texts, trigger_bytes, modulus):
    data, offsets = flatten_texts(texts * 2)
    parse = PrefixFreeParse(data, offsets, trigger_bytes, modulus)
    order = parse.in_suffix_order(np.arange(len(data)))
    assert_sorted_with_common_prefixes(
        order, parse.common_prefix, all_suffixes(texts * 2)
    )


def test_prefix_free_parse_compresses_repetitive_text():
    text = np.random.default_rng(0).integers(0, 256, 5000).tolist()
    data, offsets = flatten_texts([text] * 50)
    parse = PrefixFreeParse(data, offsets)
    assert len(parse.dictionary.order) + len(parse.parse.order) < len(data) / 15


@thorough_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200), st.data())
def test_wavelet_tree_rank(symbols, data):
    symbol = data.draw(st.sampled_from(symbols))
    pos = data.draw(st.integers(0, len(symbols)))
    actual = WaveletTree(np.array(symbols)).sorted_place(
        np.array([symbol]), np.array([pos])
    )
    assert actual == sum(other < symbol for other in symbols) + symbols[:pos].count(
        symbol
    )


def test_range_minimum_query_is_correct_for_all_ranges():
    for size in (1, 2, 16, 33, 48, 150):
        values = np.random.default_rng(size).permutation(size).astype(np.uint8)
        starts, ends = np.triu_indices(size + 1, 1)
        expected = [values[start:end].min() for start, end in zip(starts, ends)]
        assert RangeMinimumQuery(values).of(starts, ends).tolist() == expected


def test_range_minimum_query_size_is_under_twice_input_size():
    values = np.random.default_rng(0).integers(0, 5000, 200_000).astype(np.uint16)
    assert len(pickle.dumps(RangeMinimumQuery(values))) < 2 * values.nbytes


@thorough_settings
@given(strings, strings, st.integers(0, 5))
def test_matching_statistics(indexed_texts, query_texts, doc_id_limit):
    query_texts = [*query_texts, *indexed_texts, [1, 9, 2]]
    index = FmIndex(*flatten_texts(indexed_texts), np.arange(len(indexed_texts)))
    symbols, offsets = flatten_texts(query_texts)
    actual = index.matching_statistics(
        symbols, offsets, np.full(len(query_texts), doc_id_limit)
    )
    candidates = all_suffixes(indexed_texts[:doc_id_limit])
    assert actual.tolist() == [
        max(
            (len(commonprefix([suffix, candidate])) for candidate in candidates),
            default=0,
        )
        for suffix in all_suffixes(query_texts)
    ]


@thorough_settings
@given(strings, st.integers(1, 12), st.data())
def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width, data
):
    symbols, offsets = flatten_texts(texts)
    chunks = repeats.split_by_anchors(
        symbols, offsets, width, data.draw(st.integers(1, width))
    )
    covered, anchor_by_window = [], {}
    for start, end, anchor, is_periodic in zip(*chunks):
        windows = sliding_windows(tuple(symbols[start:end].tolist()), width)
        assert end - start < 3 * width
        assert is_periodic or len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered += windows
    assert covered == [
        window for text in texts for window in sliding_windows(tuple(text), width)
    ]


def test_chunks_do_not_depend_on_hash_batch_size(monkeypatch):
    symbols = np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint8)
    args = symbols, np.array([0, 1000, 1000, 1010, 3000]), 20, 5
    expected = repeats.split_by_anchors(*args)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 37)
    assert all(map(np.array_equal, expected, repeats.split_by_anchors(*args)))


def test_array_helpers():
    values = np.array([3, 1, 3, 1, 3, 2, 5], np.uint8)
    hashes = rolling_hashes(values, 3).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 0, 3, 4]
    assert sliding_minima(values, 3).tolist() == [1, 1, 1, 1, 2]
    spans = merge_spans(
        np.array([5, 0, 2, 8]), np.array([7, 2, 5, 9]), np.array([0, 5, 5, 10])
    )
    assert list(zip(*spans)) == [(0, 0, 5), (2, 0, 2), (2, 3, 4)]

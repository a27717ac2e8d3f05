import json
import random
import struct
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinimart.llm import bpe
from clinimart.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    find_split_candidates,
    pack,
    build_sequences,
)
from clinimart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clinimart.llm.tokenizing import (
    LibraryEncoder,
    CachedEncoder,
    encode_by_chunk,
    has_isolated_word_tokens,
    read_tokenizer,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(seed, seed * 7)) for seed in range(30)),
    "ab" * 20_000,
]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def encode_with_reference_tokenizer(
    tokenizer: Tokenizer, text: str | None
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return get_tokenizer_path(request.param)


def test_encode_and_decode_match_reference_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    result = bpe.decode(bpe.encode(documents(spark, TEXTS), path), path)
    actual = collect_by_doc_id(result, "n_tokens", "token_ids", "decoded")
    for doc_id, text in enumerate(TEXTS):
        n_tokens, ids, decoded = actual[doc_id]
        expected = encode_with_reference_tokenizer(tokenizer, text)
        assert (n_tokens, unpacked(ids)) == (len(expected), expected)
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)
        assert decoded == (text or "") or tokenizer.decoder is None


def test_arbitrary_text_encoding_matches_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    encoders = bpe.Encoder(read_tokenizer(path)).chunks, CachedEncoder(
        LibraryEncoder(tokenizer)
    )
    edge_cases = st.sampled_from(
        [" ", "  ", "\n", " ", "́", "'s", "<|endoftext|>", "aa"]
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=5)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        for encoder in encoders:
            actual = encode_by_chunk(pa.array(texts), encoder).to_pylist()
            assert list(map(unpacked, actual)) == [
                encode_with_reference_tokenizer(tokenizer, text) for text in texts
            ]

    assert_matches_reference()


def test_bare_word_encoding_matches_reference_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encoder = CachedEncoder(LibraryEncoder(tokenizer))
    edge_cases = st.sampled_from(
        [*" \n\r\t\xa0\u3000,.:!?'\"7é×中", "\n\n", "<|endoftext|>", *"sa"]
    )

    @settings(max_examples=1000, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        actual = encode_by_chunk(pa.array(texts), encoder, bare_words=True).to_pylist()
        assert list(map(unpacked, actual)) == [
            encode_with_reference_tokenizer(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_word_is_encoded_once_regardless_of_trailing_delimiter():
    encoder_inputs = []

    def encode(strings: list[str]) -> list[bytes]:
        encoder_inputs.extend(strings)
        return [string.encode() for string in strings]

    encode_by_chunk(
        pa.array(["Go on, on.\nGo on on,\nGo"]), CachedEncoder(encode), bare_words=True
    )
    assert encoder_inputs == ["Go", " on", ",", ".", "\n"]


@pytest.mark.parametrize("added", ["<a.b>", "<a\nb>", "word"])
def test_word_tokens_are_not_isolated_if_a_token_can_cross_word_boundaries(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert has_isolated_word_tokens(tokenizer)
    tokenizer.add_tokens([added])
    assert not has_isolated_word_tokens(tokenizer)
    assert not has_isolated_word_tokens(
        Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    )


def test_decode_skips_unknown_ids_and_returns_empty_string_for_null(spark, path):
    ids = [320, 4_000_000, 321]
    rows = [(0, struct.pack("<3I", *ids)), (1, None)]
    result = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"), path
    )
    assert collect_by_doc_id(result, "decoded") == {
        0: (Tokenizer.from_file(path).decode(ids),),
        1: ("",),
    }


def test_merges_apply_by_rank_then_left_to_right():
    table = bpe.MergeTable([(2, 3, 10), (1, 2, 11), (1, 1, 12), (1, 10, 13)])
    assert table.apply([1, 2, 3]) == [13]
    assert table.apply([1, 1, 1]) == [12, 1]
    assert table.apply([1, 1, 2]) == [1, 11]
    assert table.apply([]) == []


def test_full_cache_evicts_entries_that_were_not_reused():
    cache_misses = []

    def encode(strings: list[str]) -> list[bytes]:
        cache_misses.extend(strings)
        return [string.encode() for string in strings]

    cached_encoder = CachedEncoder(encode, limit=25)
    for batch in ("aba", "cb", "ab"):
        assert (
            b"".join(cached_encoder(pa.array(list(batch))).to_pylist())
            == batch.encode()
        )
    assert cache_misses == ["a", "b", "c", "a"]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    tokenizer_config = json.loads(read_tokenizer(get_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer_config["model"]["byte_fallback"] = True
    (config_path := tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain"):
        bpe.encode(documents(spark, []), str(config_path))


@pytest.mark.parametrize("unpadded", [(), (4, 8)])
def test_optimal_split_cost_matches_quadratic_search(unpadded):
    config = PackingConfig(
        16, unpadded_lengths=unpadded, between_sentences=2, inside_sentence=5
    )
    rng = random.Random(0)
    for _ in range(200):
        sentence_ends = np.cumsum(
            [rng.choice([1, 2, 3, 5, 9, 16, 40]) for _ in range(rng.randint(1, 25))]
        )
        doc_boundaries = np.unique(
            [0, sentence_ends[-1], *rng.choices(sentence_ends, k=3)]
        )
        candidates, penalties = find_split_candidates(
            doc_boundaries, sentence_ends, config
        )
        penalty_by_offset = dict(zip(candidates, penalties))

        def compute_cost(start: int, end: int) -> int:
            return (
                0 if end - start in unpadded else 16 - (end - start)
            ) + penalty_by_offset[end]

        min_cost = {0: 0}
        for end in candidates[1:]:
            min_cost[end] = min(
                min_cost[start] + compute_cost(start, end)
                for start in min_cost
                if end - start <= 16
            )
        splits = find_optimal_splits(candidates, penalties, config)
        assert (splits[0], splits[-1]) == (0, sentence_ends[-1]) and np.diff(
            splits
        ).max() <= 16
        assert (
            sum(compute_cost(*pair) for pair in pairwise(splits))
            == min_cost[sentence_ends[-1]]
        )


def test_packing_preserves_all_tokens_in_order_regardless_of_partitioning(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    config = PackingConfig(256, unpadded_lengths=(128,))
    tokenizer = Tokenizer.from_file(path)
    df = documents(spark, TEXTS)
    pieces = pack(df, path, config, 6000).orderBy("sequence_id", "offset").collect()
    assert sorted(pack(df.repartition(3), path, config, 6000).collect()) == pieces
    assert {piece.doc_id for piece in pieces} == set(range(len(TEXTS)))
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        expected = [*encode_with_reference_tokenizer(tokenizer, TEXTS[doc_id]), 0]
        ids = []
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (len(ids), len(expected))
            assert 4 * piece.length == len(piece.token_ids)
            ids += unpacked(piece.token_ids)
        assert ids == expected
    sequence_lengths = {}
    for piece in pieces:
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 256
    assert sum(
        256 - length for length in sequence_lengths.values() if length != 128
    ) < 0.08 * sum(sequence_lengths.values())


def test_sequences_are_split_at_sentence_boundaries_and_padded(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    config = PackingConfig(8)
    df = documents(
        spark, ["One two three. Four five six seven.", "Go", "It costs 3.5 coins."]
    )
    result = build_sequences(pack(df, path, config), config, pad_id=62).orderBy(
        "sequence_id"
    )
    decode = Tokenizer.from_file(path).decode
    assert [
        (decode(unpacked(row.token_ids)), row.doc_ids) for row in result.collect()
    ] == [
        ("One two three.____", [0]),
        (" Four five six seven.!Go!", [0, 1]),
        ("It costs 3.5 coins.!", [2]),
    ]

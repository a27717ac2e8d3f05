"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

Both run in a single pass without a shuffle. Text is split into words by the file's own normalizer
and pre-tokenizer, so Unicode classes match the library exactly. Merging is implemented here.
"""

import json
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from clinimart.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    to_list_array,
    split_batches,
)
from clinimart.llm.corpus import text_or_empty
from clinimart.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    CachedEncoder,
    encode_by_chunk,
    broadcast_tokenizer,
    read_tokenizer,
)

NO_SYMBOL = -1
MAX_CACHE_ENTRIES = 100_000
MAX_CACHED_WORD_LENGTH = 64
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids`` (packed 32-bit integers).

    No special tokens are added, but any already in the text are encoded. Null or empty text
    produces no tokens. Duplicate rows and rows with a null ID are encoded like any other.
    """
    limit_arrow_batch_size(documents.sparkSession)
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, Encoder, _load_tokenizer_definition(tokenizer_path)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=ENCODE_BATCH_BYTES):
            ids = encode_by_chunk(batch["text"], get_encoder().chunks)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = documents.select(col("doc_id").cast("long"), text)
    encoded = texts.mapInArrow(encode_texts, "doc_id long, token_ids binary")
    n_tokens = (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "token_ids")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    As in ``tokenizers``, a byte-level decoder restores the bytes, and tokens are joined with spaces
    if no decoder is configured. Null ``token_ids`` decode to empty text; unknown IDs are skipped.
    """
    get_decoder = broadcast_tokenizer(
        encoded.sparkSession, Decoder, _load_tokenizer_definition(tokenizer_path)
    )

    @arrow_udf("binary")
    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"ids": packed_ids.fill_null(b"")})], "ids"
        )
        return pa.concat_arrays(
            [get_decoder().texts(batch["ids"]) for batch in batches]
        )

    return encoded.withColumn(
        "decoded", make_valid_utf8(decode_ids("token_ids").cast("string"))
    )


def _load_tokenizer_definition(path: str) -> str:
    definition = read_tokenizer(path)
    config = json.loads(definition)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(
            token["single_word"] or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level or word-end BPE tokenizer")
    return definition


class MergeTable:
    """BPE merge rules as (left ID, right ID, merged ID), highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._merges = merges
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

    def apply(self, word: Sequence[int]) -> list[int]:
        """Apply merges in rank order, leftmost first on ties, in O(n log n) for n symbols.

        The symbols form a doubly linked list. The heap uses lazy deletion: an entry is skipped
        as stale when popped if either of its symbols has already been merged.
        """
        get_rank, merges = self._ranks.get, self._merges
        symbols = [*word, NO_SYMBOL]
        next_links = list(range(1, len(symbols) + 1))
        prev_links = list(range(-1, len(symbols)))
        ranks = enumerate(map(get_rank, pairwise(word)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]


class Encoder:
    """Encodes text chunks as packed token IDs, caching both chunks and normalized words."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._ids = vocab = config["model"]["vocab"]
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        pairs = config["model"]["merges"]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._added = {
            token["content"]: _pack_ids([token["id"]])
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = lru_cache(MAX_CACHE_ENTRIES)(self._encode_word)
        self.chunks = CachedEncoder(lambda chunks: map(self._encode_chunk, chunks))

    def _encode_chunk(self, chunk: str) -> bytes:
        encode_word = (
            self._word if len(chunk) <= MAX_CACHED_WORD_LENGTH else self._encode_word
        )
        packed_ids = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            packed_ids += (
                [self._added[part]] if i % 2 else map(encode_word, self._split(part))
            )
        return b"".join(packed_ids)

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> bytes:
        symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        return _pack_ids(
            self._merges.apply([symbol for symbol in symbols if symbol is not None])
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Decoder:
    """Decodes packed token IDs to UTF-8 by concatenating their vocabulary strings."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet() if config["decoder"] else {}
        strings = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            in_alphabet = all(character in alphabet for character in token)
            strings[token_id] = (
                bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
            )
        self._strings = pa.array(strings, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def texts(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        strings = self._strings.take(
            data.view(TOKEN_ID_DTYPE).clip(max=len(self._strings) - 1)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        if strings.null_count:
            offsets = (
                pc.indices_nonzero(strings.is_valid()).to_numpy().searchsorted(offsets)
            )
        return pc.binary_join(
            to_list_array(strings.drop_null(), offsets), self._separator
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes.

    Printable bytes keep their code point; the rest are assigned code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }

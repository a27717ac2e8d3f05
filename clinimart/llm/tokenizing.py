"""Tokenizer loading and text encoding, with caching to avoid re-tokenizing repeated words.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import os
import string
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clinimart.llm.arrays import lengths_to_offsets
from clinimart.llm.batches import to_binary_array, flatten_bytes, to_numpy

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 4 << 20
CACHE_BYTES = 24 << 20
CACHE_MISS_BATCH_SIZE = 256

# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
WORD_START_BYTES = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
PUNCTUATION = ",.:;!?"

Built = TypeVar("Built")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer(path: str) -> str:
    """Return tokenizer JSON with truncation and padding disabled. Raise if tokens span words."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    samples = ["One", " of", " the ", " two,\n", " 3."]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if encode("".join(samples)) != [
        token for chunk in samples for token in encode(chunk)
    ] or any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    ):
        raise ValueError(f"{path} has tokens that reach from one word into the next")
    return tokenizer.to_str()


def has_isolated_word_tokens(tokenizer: Tokenizer) -> bool:
    """Return True if no token merges a word with a preceding newline or trailing punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return _is_byte_level(tokenizer) and all(
        content.startswith(("<", "[")) and set(content).isdisjoint(f"{PUNCTUATION}\n")
        for content in added_tokens
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        type(pre_tokenizer) is ByteLevel
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and tokenizer.normalizer is None


def broadcast_tokenizer(
    spark: SparkSession, factory: Callable[[str], Built], tokenizer_json: str
) -> Callable[[], Built]:
    """Broadcast tokenizer JSON and return a getter that caches the factory result across tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


class CachedEncoder:
    """Encodes strings as packed token ids using a size-bounded cache.

    When the cache is full, entries with no hits since the previous eviction are evicted.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = CACHE_BYTES
    ):
        self._encode = encode
        self._limit = limit
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._reused = np.zeros(0, bool)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._strings.nbytes + self._ids.nbytes > self._limit:
            self._forget_unused()
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        matches = pc.index_in(self._strings, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[to_numpy(matches.drop_null())] = np.flatnonzero(
            to_numpy(matches.is_valid())
        )
        self._reused[cache_indices[cache_indices >= 0]] = True
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = [
            pa.array(
                self._encode(
                    to_numpy(misses[start : start + CACHE_MISS_BATCH_SIZE]).tolist()
                ),
                pa.binary(),
            )
            for start in range(0, len(misses), CACHE_MISS_BATCH_SIZE)
        ]
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._reused = np.pad(self._reused, (0, len(misses)))
        return self._ids.take(cache_indices).take(encoded.indices)

    def _forget_unused(self) -> None:
        self._strings = self._strings.filter(self._reused)
        self._ids = self._ids.filter(self._reused)
        self._reused = np.zeros(len(self._strings), bool)


class LibraryEncoder:
    """Encodes chunks with the ``tokenizers`` library.

    The library's per-text overhead is about the cost of encoding one word. Byte-level tokenization
    is lossless, so in that case chunks are concatenated, encoded and split again by byte length.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Each task has one core, so the library's threads would compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._token_bytes = None
        if _is_byte_level(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.array([len(token or "") for token in tokens])
            for token_id, token in tokenizer.get_added_tokens_decoder().items():
                self._token_bytes[token_id] = len(token.content.encode())

    def __call__(self, chunks: list[str]) -> list[bytes]:
        groups: list[list[str]] = []
        for chunk in chunks:
            if (
                groups
                and self._token_bytes is not None
                and chunk[0] == " "
                and chunk[1:2].strip()
            ):
                groups[-1].append(chunk)
            else:
                groups.append([chunk])
        encodings = self._tokenizer.encode_batch_fast(
            list(map("".join, groups)), add_special_tokens=False
        )
        if self._token_bytes is None:
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        packed_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets)
            * ids.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]


def encode_by_chunk(
    texts: pa.Array, encoder: CachedEncoder, bare_words: bool = False
) -> pa.Array:
    """Split each text into chunks, encode them and concatenate their packed token ids.

    A chunk starts at the space before a word, where pre-tokenizers already split the text. If the
    tokenizer satisfies :func:`has_isolated_word_tokens`, set ``bare_words`` to also split words from
    preceding newlines and trailing punctuation, which avoids re-encoding a word for each context.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = WORD_START_BYTES[data[spaces + 1]]
    is_boundary[offsets] = True
    if bare_words:
        newlines = np.flatnonzero((data[:-1] == ord("\n")) & ~is_boundary[1:-1])
        next_byte = data[newlines + 1]
        newlines = newlines[
            np.where(
                next_byte < 0x80, ALPHANUMERIC[next_byte], WORD_START_BYTES[next_byte]
            )
        ]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
        before_punct = np.flatnonzero(
            np.logical_or.reduce([data[1:] == ord(c) for c in PUNCTUATION])
        )
        is_boundary[before_punct + 1] |= ALPHANUMERIC[data[before_punct]]
    chunk_offsets = np.flatnonzero(is_boundary)
    packed, packed_offsets = flatten_bytes(
        encoder(to_binary_array(data, chunk_offsets))
    )
    return to_binary_array(
        packed, packed_offsets[np.searchsorted(chunk_offsets, offsets)]
    )

"""Order-preserving packing of documents into training sequences with minimal padding.

Documents are concatenated in ``doc_id`` order. Dynamic programming selects the split points that
minimise padding plus a penalty for each split inside a document. The corpus is shuffled once into
contiguous shards, which are solved optimally and independently. Each shard boundary adds at most
one partially filled sequence.
"""

import re
import struct
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    when,
)
from tokenizers import Tokenizer

from clinimart.arguments import validate_range
from clinimart.llm.arrays import (
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    sorted_union,
)
from clinimart.llm.batches import (
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    combine_chunks,
    slices,
    to_numpy,
)
from clinimart.llm.corpus import select_texts
from clinimart.llm.shards import SHARD_BYTES, assign_ordered_shards
from clinimart.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    LibraryEncoder,
    CachedEncoder,
    encode_by_chunk,
    has_isolated_word_tokens,
    broadcast_tokenizer,
    read_tokenizer,
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
SEQUENCES_PER_SHARD = 1 << 32
FORCED_CUTS_PER_WINDOW = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length settings and split penalties, with penalties measured in padding tokens.

    A sequence is padded to ``window`` unless its length is in ``unpadded_lengths``, which the
    trainer batches separately. A sentence is split only if it exceeds the window.
    """

    window: int = 1024
    end_id: int = 0
    unpadded_lengths: tuple[int, ...] = ()
    between_sentences: int = 8
    inside_sentence: int = 64

    def __post_init__(self) -> None:
        validate_range("window", self.window, 1)
        validate_range("between_sentences", self.between_sentences, 0)
        validate_range("inside_sentence", self.inside_sentence, 0)
        for length in self.unpadded_lengths:
            validate_range("unpadded_lengths", length, 1, self.window)


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with binary ``token_ids``.

    Each document has ``doc_tokens`` tokens including a trailing ``end_id``; a null or empty text
    has only that token. ``start`` is the piece's token offset in the document, and ``offset`` is
    its offset in the sequence. ``sequence_id`` increases with ``doc_id`` but is not consecutive.
    Rows are deduplicated by ``doc_id``, and rows with a null id are dropped. The result is
    independent of the input partitioning.
    """
    limit_arrow_batch_size(documents.sparkSession)
    get_tokenizer = broadcast_tokenizer(
        documents.sparkSession, _SentenceTokenizer, read_tokenizer(tokenizer_path)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        tokens, doc_offsets = get_tokenizer().tokens(
            combine_chunks(shard["text"]), config.end_id
        )
        # Release the memory Arrow retains after tokenization, since NumPy can't reuse it.
        pa.default_memory_pool().release_unused()
        candidates, penalties = find_split_candidates(
            doc_offsets, get_tokenizer().sentence_ends(tokens), config
        )
        splits = find_optimal_splits(candidates, penalties, config)
        piece_offsets = sorted_union(doc_offsets, splits)
        starts = piece_offsets[:-1]
        doc_idx = segment_ids_at(doc_offsets, starts)
        sequence_idx = segment_ids_at(splits, starts)
        return pa.table(
            {
                "doc_id": to_numpy(shard["doc_id"])[doc_idx],
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
                + sequence_idx,
                "offset": starts - splits[sequence_idx],
                "token_ids": to_binary_array(tokens, piece_offsets),
            }
        )

    sharded, _ = assign_ordered_shards(select_texts(documents), shard_bytes)
    sanitized = sharded.select("shard", "doc_id", make_valid_utf8("text").alias("text"))
    return sanitized.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def build_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into padded sequences, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "token_ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    length = col("n_tokens")
    padded_length = when(length.isin(*config.unpadded_lengths), length).otherwise(
        config.window
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_bytes = (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int")
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, padded_bytes, lit(struct.pack("<I", pad_id))).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token positions where a sequence may end, and the penalty for each."""
    boundaries = sorted_union(doc_offsets, sentence_ends)
    gaps = np.diff(boundaries)
    step = max(1, config.window // FORCED_CUTS_PER_WINDOW)
    n_forced = np.where(gaps > config.window, (gaps - 1) // step, 0)
    forced = np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    candidates = np.sort(np.concatenate([boundaries, forced]))
    penalties = np.full(len(candidates), config.between_sentences)
    penalties[np.searchsorted(candidates, forced)] = config.inside_sentence
    penalties[np.searchsorted(candidates, doc_offsets)] = 0
    return candidates, penalties


def find_optimal_splits(
    candidates: np.ndarray, penalties: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Return the splits, from first candidate to last, that minimise padding plus penalties.

    The token count is fixed, so minimising padding is equivalent to minimising total padded length.
    Every padded sequence costs one window regardless of where it starts, so the best predecessor is
    the lowest-cost split within one window. A monotonic queue tracks this sliding window minimum in
    amortised constant time. Ties are broken in favour of later splits.
    """
    window = config.window
    positions = candidates.tolist()
    fit_starts, fit_offsets = _exact_fits(candidates, config.unpadded_lengths)
    costs, predecessors = [0], [0]
    queue = deque([0])
    for i, penalty in enumerate(penalties[1:].tolist(), 1):
        position = positions[i]
        while positions[queue[0]] < position - window:
            queue.popleft()
        best_start = queue[0]
        best_cost = costs[best_start] + window
        for start in fit_starts[fit_offsets[i] : fit_offsets[i + 1]]:
            if (
                unpadded_cost := costs[start] + position - positions[start]
            ) < best_cost:
                best_start, best_cost = start, unpadded_cost
        best_cost += penalty
        while queue and costs[queue[-1]] >= best_cost:
            queue.pop()
        queue.append(i)
        costs.append(best_cost)
        predecessors.append(best_start)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return candidates[path[::-1]]


def _exact_fits(
    candidates: np.ndarray, lengths: tuple[int, ...]
) -> tuple[memoryview, memoryview]:
    """For each candidate, find the earlier candidates whose distance from it is in ``lengths``.

    Return their indices as a flat array, along with per-candidate offsets into that array.
    """
    index_by_position = np.full(
        candidates[-1] + 1 + max(lengths, default=0), -1, np.int32
    )
    index_by_position[candidates] = np.arange(len(candidates))
    starts = np.empty((len(candidates), len(lengths)), np.int32)
    for column, length in enumerate(sorted(lengths, reverse=True)):
        starts[:, column] = index_by_position[candidates - length]
    return memoryview(starts[starts >= 0]), memoryview(
        lengths_to_offsets((starts >= 0).sum(axis=1))
    )


class _SentenceTokenizer:
    """Tokenizer that also detects sentence boundaries from token ids alone."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._chunks = CachedEncoder(LibraryEncoder(tokenizer))
        self._bare_words = has_isolated_word_tokens(tokenizer)
        vocab = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]

        def build_vocab_mask(pattern: str) -> np.ndarray:
            return np.array(
                [bool(match) for match in map(re.compile(pattern).search, vocab)]
            )

        self._always_ends = build_vocab_mask(r"[\n。！？]\Z")
        self._may_end = build_vocab_mask(r"""[.!?]["')\]]*\Z""")
        self._opens_with_space = build_vocab_mask(r"\A\s")

    def tokens(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and document offsets, appending ``end_id`` to each text."""
        tokens, lengths = [], []
        for batch in slices(texts, ENCODE_BATCH_BYTES):
            data, offsets = flatten_bytes(
                encode_by_chunk(texts[batch], self._chunks, self._bare_words)
            )
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            tokens.append(np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))

    def sentence_ends(self, tokens: np.ndarray) -> np.ndarray:
        ids, next_ids = tokens[:-1], tokens[1:]
        is_end = self._always_ends[ids] | (
            self._may_end[ids] & self._opens_with_space[next_ids]
        )
        return np.flatnonzero(is_end) + 1

"""Byte-level removal of long repeated substrings using suffix arrays.

:mod:`clinimart.llm.repeats` partitions candidate text segments into shards. That text is highly
repetitive, so each shard sorts its suffixes using a prefix-free parse. Repeats are adjacent
suffixes whose longest common prefix (LCP) reaches the minimum length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clinimart.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    segment_ids,
    concat_ranges,
    segment_sums,
    window_starts,
)
from clinimart.llm.batches import (
    to_binary_array,
    excerpts,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    split_batches,
    to_numpy,
)
from clinimart.llm.corpus import select_texts, apply_text_updates
from clinimart.llm.prefix_free import PrefixFreeParse
from clinimart.llm.repeats import RepeatSearch, ShardingConfig

MIN_BYTES = 200
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``n_bytes``, ``n_removed``, maximal removed ``spans`` and ``kept`` per document.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs
    elsewhere in the same or another document, including overlapping matches. All occurrences are
    removed, and matches never cross document boundaries. With ``whole_characters``, spans are
    extended to character boundaries. Null text is treated as empty. Rows with the same id count as
    one document, and rows with a null id are dropped.
    """

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_bytes)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans(batch, whole_characters) for batch in split_batches(batches)
        )

    texts = select_texts(documents).withColumn("text", col("text").cast("binary"))
    search = RepeatSearch(min_bytes, _ByteUnits, find_repeats, sharding)
    return search.with_spans(texts).mapInArrow(process_batches, RESULT_SCHEMA)


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove repeated substrings at character boundaries, keeping documents that become empty."""
    results = remove_repeated_bytes(documents, min_bytes, whole_characters=True)
    updated_text = when(col("n_removed") > 0, col("kept").cast("string"))
    return apply_text_updates(documents, results, updated_text)


class _ByteUnits:
    def __init__(self, texts: pa.Array):
        self._data, self.bounds = flatten_bytes(texts)

    def symbols(self) -> np.ndarray:
        return self._data

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return excerpts(self._data, starts, lengths)


def _find_repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    data, offsets = flatten_bytes(shard["text"])
    parse = PrefixFreeParse(data, offsets)
    suffixes = parse.in_suffix_order(window_starts(offsets, min_bytes))
    matches_next = parse.common_prefix(suffixes[:-1], suffixes[1:]) >= min_bytes
    group_ids = lengths_to_offsets(~matches_next)
    copies = np.repeat(to_numpy(shard["copies"]), np.diff(offsets))[suffixes]
    repeat_starts = suffixes[np.bincount(group_ids, copies)[group_ids] > 1]
    rows, starts, ends = merge_spans(repeat_starts, repeat_starts + min_bytes, offsets)
    keys = shard["key"].take(rows)
    first_docs = shard["first_doc"].take(rows)
    return pa.table({"key": keys, "from_doc": first_docs, "start": starts, "end": ends})


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    spans, span_offsets = flatten_lists(batch["spans"])
    base = offsets[segment_ids(span_offsets)]
    starts = base + to_numpy(spans.field("start"))
    ends = base + to_numpy(spans.field("end"))
    if whole_characters:
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        is_char_boundary[offsets] = True
        while not (is_char_boundary[starts].all() and is_char_boundary[ends].all()):
            starts = starts - ~is_char_boundary[starts]
            ends = ends + ~is_char_boundary[ends]
    rows, starts, ends = merge_spans(starts, ends, offsets)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    n_removed = segment_sums(ends - starts, span_offsets)
    kept_bytes = np.delete(data, concat_ranges(offsets[rows] + starts, ends - starts))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(n_removed)
            ),
        }
    )

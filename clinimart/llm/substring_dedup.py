"""Cross-document deduplication of long word sequences using FM-indexes.

:mod:`clinimart.llm.repeats` partitions candidate text segments into shards. Each shard indexes its
segments by the first document that contains them, then queries the index with those segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clinimart.llm.arrays import (
    lengths_to_offsets,
    span_coverage_mask,
    merge_spans,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from clinimart.llm.batches import flatten_lists, to_list_array, split_batches, to_numpy
from clinimart.llm.corpus import select_texts, apply_text_updates
from clinimart.llm.fm_index import FmIndex
from clinimart.llm.repeats import RepeatSearch, ShardingConfig
from clinimart.llm.words import split_words

MIN_WORDS = 50
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept string"
)


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``n_words``, ``n_removed``, removed word ``spans`` and ``kept`` text per document.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller ``doc_id``. The first document keeps all of its occurrences. Words are compared
    without normalization, and the remaining words are joined by single spaces. Null text is treated
    as empty. Rows with the same id count as one document, and rows with a null id are dropped.
    """

    def find_matches(shard: pa.Table) -> pa.Table:
        return _find_matches_in_shard(shard, min_words)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, split_batches(batches))

    search = RepeatSearch(min_words, _WordUnits, find_matches, sharding)
    return search.with_spans(select_texts(documents)).mapInArrow(
        process_batches, RESULT_SCHEMA
    )


def deduplicate_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages. Documents with nothing to remove keep their whitespace."""
    results = remove_duplicate_passages(documents, min_words)
    return apply_text_updates(
        documents, results, when(col("n_removed") > 0, col("kept"))
    )


class _WordUnits:
    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.bounds = self._words.bounds

    def symbols(self) -> np.ndarray:
        return self._words.hashes()

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self._words.joined(
            concat_ranges(starts, lengths), lengths_to_offsets(lengths)
        )


def _find_matches_in_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Look up each segment once for its first document and once for all later documents."""
    words = split_words(shard["text"])
    symbols = words.ids + 1
    first_docs = to_numpy(shard["first_doc"])
    index = FmIndex(symbols, words.bounds, first_docs)

    shared_rows = np.flatnonzero(to_numpy(shard["last_doc"]) > first_docs)
    query_rows = np.concatenate([np.arange(len(shard)), shared_rows])
    query_docs = np.concatenate([first_docs, first_docs[shared_rows] + 1])
    sizes = np.diff(words.bounds)[query_rows]
    queries = symbols[concat_ranges(words.bounds[query_rows], sizes)]
    offsets = lengths_to_offsets(sizes)
    match_lengths = index.matching_statistics(queries, offsets, query_docs)

    matches = np.flatnonzero(match_lengths >= min_words)
    rows, starts, ends = merge_spans(matches, matches + match_lengths[matches], offsets)
    keys = shard["key"].take(query_rows[rows])
    return pa.table(
        {"key": keys, "from_doc": query_docs[rows], "start": starts, "end": ends}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    spans, span_offsets = flatten_lists(batch["spans"])
    base = words.bounds[segment_ids(span_offsets)]
    starts = base + to_numpy(spans.field("start"))
    ends = base + to_numpy(spans.field("end"))
    is_removed = span_coverage_mask(len(words.ids), starts, ends)
    n_removed = segment_sums(is_removed, words.bounds)
    rows, starts, ends = merge_spans(starts, ends, words.bounds)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "spans": to_list_array(
                spans, np.searchsorted(rows, np.arange(len(words.bounds)))
            ),
            "kept": words.joined(
                np.flatnonzero(~is_removed),
                words.bounds - lengths_to_offsets(n_removed),
            ),
        }
    )

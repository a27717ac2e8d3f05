"""Shard a corpus so that a small index per shard finds every repeated window in the corpus.

A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so equal windows
have equal anchors. Consecutive windows with the same anchor form a *piece*, and pieces are hash
partitioned by anchor. This co-locates all occurrences of a window, so shards are independent.

Three optimisations keep shards small. Pieces whose anchor occurs only once in the corpus contain no
repeats and are filtered out. Identical pieces are deduplicated, keeping their count and their first
and last document. Skewed anchors with too many distinct pieces, such as a footer that follows many
different texts, are split again with longer anchors. The final anchor is the whole window, which
cannot be skewed in this way.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from clinimart.arguments import validate_range
from clinimart.llm.arrays import (
    run_start_mask,
    segment_ids_at,
    segment_ids,
    rolling_hashes,
    sliding_minima,
)
from clinimart.llm.batches import flatten_lists, limit_arrow_batch_size, split_batches
from clinimart.llm.steps import stored, with_group_aggregates
from clinimart.operators.joins import salted_join

WINDOWS_AT_ONCE = 1 << 16
POSITION_BITS = np.uint64(0xFFFFFFFF)
HOLDERS = ("copies", "first_doc", "last_doc")
# Output schema of a shard search: spans of a piece, and the minimum doc_id each applies to.
FOUND = "key binary, from_doc long, start long, end long"


class UnitSequences(Protocol):
    """A batch of texts as sequences of bytes or of words."""

    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Encode each unit as an unsigned integer that is consistent across batches."""

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract each range of units as a separate text."""


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on shard size and pieces per anchor. Neither affects the result."""

    shard_bytes: int = 1 << 20
    pieces_per_anchor: int = 500

    def __post_init__(self) -> None:
        validate_range("shard_bytes", self.shard_bytes, 1)
        validate_range("pieces_per_anchor", self.pieces_per_anchor, 1)


@dataclass(frozen=True)
class RepeatSearch:
    """Finds repeats of ``window`` units by calling ``search_shard`` on the pieces of each shard.

    ``search_shard`` receives ``key``, ``text`` and the :data:`HOLDERS` columns, and returns a
    table with the :data:`FOUND` schema.
    """

    window: int
    units: Callable[[pa.Array], UnitSequences]
    search_shard: Callable[[pa.Table], pa.Table]
    sharding: ShardingConfig = ShardingConfig()

    def with_spans(self, texts: DataFrame) -> DataFrame:
        """Add ``spans``: each text's repeated ranges (unordered, may overlap), or null if none."""
        limit_arrow_batch_size(texts.sparkSession)
        window = validate_range("window", self.window, 1)
        doc_id = col("doc_id")
        doc_stats = {
            "copies": lit(1).cast("long"),
            "first_doc": doc_id,
            "last_doc": doc_id,
        }
        keyed = texts.withColumns({"key": doc_id, **doc_stats}).select(
            "key", "text", *HOLDERS
        )
        anchor_lengths = sorted({ceil(window / 4), window - window // 8, window})
        spans = (
            self._found_in(keyed, anchor_lengths)
            .filter(col("key") >= col("from_doc"))
            .groupBy(col("key").alias("doc_id"))
            .agg(collect_list(struct("start", "end")).alias("spans"))
        )
        return texts.join(stored(spans), "doc_id", "left")

    def _found_in(self, texts: DataFrame, anchor_lengths: list[int]) -> DataFrame:
        """Find repeated spans in ``texts``, recursing on the pieces of skewed anchors."""
        anchor_length, *next_lengths = anchor_lengths
        occurrences = stored(
            with_group_aggregates(
                stored(self._cut(texts, anchor_length)),
                ["anchor"],
                {"seen": F.sum(col("copies") + col("periodic").cast("long"))},
                spread_by=["key", "offset"],
                having=col("seen") > 1,
            ).drop("seen", "periodic")
        )
        pieces = stored(self._distinct_pieces(texts, occurrences))
        skewed = (col("siblings") > self.sharding.pieces_per_anchor) & lit(
            bool(next_lengths)
        )
        total_bytes, has_skew = pieces.agg(F.sum("size"), bool_or(skewed)).first()
        n_shards = (total_bytes or 0) // self.sharding.shard_bytes + 1
        spans = (
            pieces.filter(~skewed)
            .select(
                "key",
                "text",
                *HOLDERS,
                pmod(xxhash64("anchor"), n_shards).alias("shard"),
            )
            .groupBy("shard")
            .applyInArrow(self.search_shard, FOUND)
        )
        if has_skew:
            skewed_pieces = pieces.filter(skewed).select("key", "text", *HOLDERS)
            spans = spans.unionByName(
                stored(self._found_in(skewed_pieces, next_lengths))
            )
        piece_spans = stored(spans).withColumnRenamed("key", "piece")
        return salted_join(occurrences, piece_spans, "piece", "key").select(
            "key",
            "from_doc",
            (col("offset") + col("start")).alias("start"),
            (col("offset") + col("end")).alias("end"),
        )

    def _cut(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return one row per piece occurrence; ``piece`` is a 128-bit digest of its units."""
        window, read_units = self.window, self.units

        def split_into_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                units = read_units(batch["text"])
                symbols = units.symbols()
                starts, ends, anchors, periodic = split_by_anchors(
                    symbols, units.bounds, window, anchor_length
                )
                view, digest = memoryview(symbols), xxhash.xxh3_128_digest
                digests = [
                    digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
                ]
                rows = segment_ids_at(units.bounds, starts)
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ("key", *HOLDERS)}
                    | {
                        "anchor": anchors.view(np.int64),
                        "piece": pa.array(digests, pa.binary()),
                        "offset": starts - units.bounds[rows],
                        "length": ends - starts,
                        "periodic": periodic,
                    }
                )

        ddl = "anchor long, piece binary, offset long, length long, periodic boolean"
        return texts.mapInArrow(
            split_into_pieces, f"{_schema_ddl(texts, 'key', *HOLDERS)}, {ddl}"
        )

    def _distinct_pieces(self, texts: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Deduplicate pieces, adding their text and the count of distinct pieces per anchor."""
        read_units = self.units
        distinct = occurrences.groupBy("anchor", "piece", "length").agg(
            F.sum("copies").alias("copies"),
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
            F.min("key").alias("key"),
            min_by("offset", "key").alias("offset"),
        )
        counted = with_group_aggregates(
            distinct, ["anchor"], {"siblings": count("*")}, ["piece"]
        )
        metadata_cols = ("anchor", "siblings", *HOLDERS)
        ranges = counted.groupBy("key").agg(
            collect_list(struct("piece", "offset", "length", *metadata_cols)).alias(
                "wanted"
            )
        )

        def extract_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                units = read_units(batch["text"])
                flat_ranges, bounds = flatten_lists(batch["wanted"])
                starts = (
                    units.bounds[segment_ids(bounds)]
                    + flat_ranges.field("offset").to_numpy()
                )
                for offset in range(0, len(flat_ranges), 2048):
                    chunk = flat_ranges[offset : offset + 2048]
                    lengths = chunk.field("length").to_numpy()
                    text = units.excerpts(starts[offset : offset + len(chunk)], lengths)
                    yield pa.record_batch(
                        {"key": chunk.field("piece"), "text": text}
                        | {name: chunk.field(name) for name in metadata_cols}
                    )

        schema = f"key binary, {_schema_ddl(texts, 'text')}, {_schema_ddl(counted, *metadata_cols)}"
        pieces = (
            texts.select("key", "text")
            .join(ranges, "key")
            .mapInArrow(extract_pieces, schema)
        )
        return pieces.withColumn("size", octet_length("text"))


def _schema_ddl(rows: DataFrame, *names: str) -> str:
    types = dict(rows.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in names)


def split_by_anchors(
    symbols: np.ndarray, bounds: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into pieces and return their starts, ends, anchors and periodic flags.

    Each window belongs to exactly one piece. A piece is periodic if its anchor recurs inside it;
    only then can it contain duplicate windows. Every piece is shorter than three windows.
    """
    starts, anchors = _anchor_changes(symbols, window, anchor_length)
    # Split anchor runs at sequence boundaries and drop the windows that cross a boundary.
    valid = np.flatnonzero(np.diff(bounds) >= window)
    edges = np.union1d(
        starts, np.concatenate([bounds[valid], bounds[valid + 1] - window + 1])
    )
    seq_ids = segment_ids_at(bounds, edges[:-1])
    in_bounds = edges[:-1] + window <= bounds[seq_ids + 1]
    run_starts = edges[:-1][in_bounds]
    run_ends = edges[1:][in_bounds]
    seq_ids = seq_ids[in_bounds]
    anchors = anchors[segment_ids_at(starts, run_starts)]

    is_new_anchor = run_start_mask(anchors, seq_ids)
    offsets = run_starts - np.maximum.accumulate(np.where(is_new_anchor, run_starts, 0))
    is_start = is_new_anchor | run_start_mask(offsets // window)
    is_end = np.roll(is_start, -1)
    return (
        run_starts[is_start],
        run_ends[is_end] + window - 1,
        anchors[is_start],
        ~is_end[is_start],
    )


def _anchor_changes(
    symbols: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each window at which the anchor position changes."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_position = -1
    for offset in range(0, len(symbols) - window + 1, WINDOWS_AT_ONCE):
        chunk = symbols[offset : offset + WINDOWS_AT_ONCE + window - 1]
        hashes = rolling_hashes(chunk, anchor_length)
        packed = (hashes & ~POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        minima = sliding_minima(packed, window - anchor_length + 1)
        positions = (minima & POSITION_BITS).view(np.int64)
        changes = np.flatnonzero(np.diff(positions, prepend=last_position - offset))
        starts.append(offset + changes)
        anchors.append(hashes[positions[changes]])
        last_position = offset + positions[-1]
    return np.concatenate(starts), np.concatenate(anchors)

"""Link matching documents within buckets of any size, without materializing all pairs.

A task compares the documents in one *tile* and returns a spanning forest, so it emits no more rows
than it reads. A small bucket fits in one tile. A large bucket takes two passes:

1. The bucket is split into tiles, and a few *pivot* rows are replicated to all of them. Documents
   connected to the largest pivot component are *settled* and need no further mutual comparison.
2. Unsettled documents are compared with the whole bucket, again in tiles. If there are many, the
   caller can first prune *singletons*, which are guaranteed to have no match in the bucket.

No links are lost, and a very large cluster of near-duplicates costs little more than a scan.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import compress, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from clinimart.arguments import validate_range
from clinimart.llm.arrays import run_start_mask
from clinimart.llm.batches import split_batches, to_numpy
from clinimart.llm.steps import BROADCAST_GROUPS, stored, with_group_aggregates
from clinimart.operators.joins import salted_join

TILE_ROWS = 256
SECOND_PASS_GROWTH = 4
ROWS_PER_PILOT = 8
# Approximate number of pairs per prefilter call.
PAIRS_AT_ONCE = 1 << 17
OUTCOME = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "settled": pa.bool_(),
    }
)

# Returns a mask of the candidate rows in a tile that match a given row.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
# Builds a MatchFn from a tile's payloads.
MatcherFactory = Callable[[Sequence[bytes]], MatchFn]
# Returns a mask of the rows in a block that match any candidate row, excluding self-matches.
PrefilterFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
PrefilterFactory = Callable[[Sequence[bytes]], PrefilterFn]
# Given distinct ``doc_id``s, returns a subset guaranteed to match none of the others.
SingletonFinder = Callable[[DataFrame], DataFrame]


def with_representatives(rows: DataFrame, digest: str) -> DataFrame:
    """Add ``representative``: the smallest ``doc_id`` among the rows with the same digest."""
    return with_group_aggregates(
        rows, [digest], {"representative": F.min("doc_id")}, ["doc_id"]
    )


def with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining each row's representative to its root."""
    lookup = roots.withColumnRenamed("doc_id", "representative")
    return (
        salted_join(rows, lookup, "representative", "doc_id", "left")
        .withColumn("component_id", coalesce("root", "representative"))
        .withColumn("kept", col("doc_id") == col("component_id"))
        .drop("representative", "root")
    )


def bucket_links(
    members: DataFrame,
    payloads: DataFrame | None,
    matcher: MatcherFactory,
    tile_rows: int = TILE_ROWS,
    find_singletons: SingletonFinder | None = None,
    screener: PrefilterFactory | None = None,
    possible_buckets: float = math.inf,
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) with the same connectivity as each bucket's matches.

    ``members`` has ``bucket``, ``doc_id`` and optionally ``weight``, the number of ordinary rows
    that a large payload counts as. ``payloads`` has ``doc_id`` and a binary ``payload``. Pass None
    if ``members`` already has that column, which avoids a join for small payloads.

    If most rows in a bucket have no match, a ``screener`` prefilters them to avoid the row-by-row
    search. ``possible_buckets`` is an upper bound on the bucket count for any input; if it is
    small, members are partitioned into tiles in a single shuffle.
    """
    weight = col("weight") if "weight" in members.columns else lit(1)
    aggregates = {
        "size": F.count("*"),
        "tiles": ceil(F.sum(weight) / validate_range("tile_rows", tile_rows, 1)),
        "first": F.min("doc_id"),
    }
    has_pairs = col("size") > 1
    rows = with_group_aggregates(
        members, ["bucket"], aggregates, ["doc_id"], has_pairs, possible_buckets
    )
    if payloads is not None:
        rows = stored(rows.join(payloads, "doc_id"))
    elif possible_buckets > BROADCAST_GROUPS:
        rows = stored(rows)

    n_tiles = col("tiles")
    is_pivot = (col("doc_id") == col("first")) | (
        _hash_salt(n_tiles * ROWS_PER_PILOT) == 0
    )
    tile_ids = when(is_pivot, _index_range(n_tiles)).otherwise(
        array(_hash_salt(n_tiles))
    )
    first_pass = stored(
        _compare_in_tiles(
            rows, tile_ids, is_pivot, matcher, screener, marked_are_connected=False
        )
    )

    large_buckets = rows.filter(n_tiles > 1)
    join_keys = ["bucket", "doc_id"]
    weighted = large_buckets.select(*join_keys, weight.alias("weight"))
    unsettled = stored(
        weighted.join(first_pass.filter("settled"), join_keys, "left_anti")
    )
    bucket_loads = unsettled.groupBy("bucket").agg(F.sum("weight").alias("load"))
    [max_load] = bucket_loads.agg(F.max("load")).first()
    if max_load is None:
        return first_pass.select("doc_id", "root")
    if find_singletons and max_load > tile_rows * SECOND_PASS_GROWTH:
        singletons = find_singletons(stored(large_buckets.select("doc_id").distinct()))
        large_buckets = large_buckets.join(stored(singletons), "doc_id", "left_anti")
    second_pass = _second_pass(
        large_buckets, unsettled.select(join_keys), weight, matcher, screener, tile_rows
    )
    return first_pass.unionByName(second_pass).select("doc_id", "root")


def _second_pass(
    rows: DataFrame,
    loose: DataFrame,
    weight: Column,
    matcher: MatcherFactory,
    screener: PrefilterFactory | None,
    tile_rows: int,
) -> DataFrame:
    """Split each bucket into blocks, unsettled first, and compare each unsettled block with all."""
    flagged = rows.join(
        loose.withColumn("loose", lit(True)), ["bucket", "doc_id"], "left"
    )
    is_settled = col("loose").isNull()

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, weight).otherwise(0))
            / (tile_rows * SECOND_PASS_GROWTH)
        )

    n_unsettled = col("n_loose")
    n_settled = col("n_settled")
    aggregates = {
        "n_loose": count_blocks(~is_settled),
        "n_settled": count_blocks(is_settled),
    }
    rows_with_counts = with_group_aggregates(
        flagged, ["bucket"], aggregates, ["doc_id"], n_unsettled > 0
    )
    settled_block_id = n_unsettled + _hash_salt(greatest(n_settled, lit(1)))
    block_id = when(is_settled, settled_block_id).otherwise(_hash_salt(n_unsettled))
    tile_ids = transform(
        _index_range(when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled)),
        lambda other_id: greatest(block_id, other_id) * n_unsettled
        + least(block_id, other_id),
    )
    return _compare_in_tiles(
        rows_with_counts,
        tile_ids,
        is_settled,
        matcher,
        screener,
        marked_are_connected=True,
    )


def _hash_salt(choices: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), choices)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _compare_in_tiles(
    rows: DataFrame,
    tiles: Column,
    is_marked: Column,
    matcher: MatcherFactory,
    screener: PrefilterFactory | None,
    marked_are_connected: bool,
) -> DataFrame:
    """Repartition rows by tile and find each row's component root within the tile.

    A row is settled if it is connected to the largest component of marked rows. The output omits
    marked rows already known to be connected, and unsettled rows that are their own root.
    """

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket, ids, marks, payloads in _iter_tiles(batches):
            match = matcher(payloads)
            seeds = np.flatnonzero(marks)
            prefilter = screener(payloads) if screener else None
            if len(seeds) > 1 and not marked_are_connected:
                labels = label_components(match, len(ids), seeds, screen=prefilter)[
                    seeds
                ]
                seeds = seeds[labels == np.bincount(labels).argmax()]
            labels = label_components(
                match, len(ids), np.arange(len(ids)), seeds, prefilter
            ).tolist()
            seed_label = labels[seeds[0]] if len(seeds) else None
            for row, label in enumerate(labels):
                is_settled = label == seed_label
                if (is_settled or label != row) and not (
                    marks[row] and marked_are_connected
                ):
                    yield bucket, ids[row], ids[label], is_settled

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_links(batches)
        while chunk := list(islice(records, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=OUTCOME)

    tile = explode(tiles).alias("tile")
    return (
        rows.select("bucket", tile, "doc_id", is_marked.alias("marked"), "payload")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "doc_id")
        .mapInArrow(
            compare_tiles, "bucket long, doc_id long, root long, settled boolean"
        )
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(bucket, ids, marks, payloads)`` for each tile. A tile may span several batches."""

    def iter_chunks() -> Iterator[tuple]:
        for batch in split_batches(batches, "payload"):
            buckets, tiles, *columns = map(to_numpy, batch.columns)
            columns = [column.tolist() for column in columns]
            offsets = [
                *np.flatnonzero(run_start_mask(buckets, tiles)).tolist(),
                len(batch),
            ]
            for start, end in pairwise(offsets):
                yield buckets[start], tiles[start], [
                    column[start:end] for column in columns
                ]

    for (bucket, _), chunks in groupby(iter_chunks(), itemgetter(0, 1)):
        ids, marks, payloads = [], [], []
        for _, _, (chunk_ids, chunk_marks, chunk_payloads) in chunks:
            ids += chunk_ids
            marks += chunk_marks
            payloads += chunk_payloads
        yield int(bucket), ids, marks, payloads


def label_components(
    match: MatchFn,
    size: int,
    rows: np.ndarray,
    connected: Sequence[int] = (),
    screen: PrefilterFn | None = None,
) -> np.ndarray:
    """Label ``rows`` with their component's root row; ``connected`` rows start as one component.

    Each row is compared only with unvisited rows, so a cluster of duplicates takes linear time.
    If given, ``screen`` prefilters rows in blocks, and those with no unvisited match are skipped.
    """
    labels = np.full(size, -1)
    frontier = list(connected)
    to_expand = []
    passed_prefilter = set()
    labels[frontier] = frontier[:1]
    unvisited = rows[labels[rows] < 0]
    while len(unvisited):
        block_size = max(PAIRS_AT_ONCE // len(unvisited), 1)
        if to_expand:
            row = to_expand.pop()
            is_match = match(row, unvisited)
            if len(neighbors := unvisited[is_match]):
                labels[neighbors] = labels[row]
                frontier += neighbors.tolist()
                unvisited = unvisited[~is_match]
        elif frontier:
            to_expand = frontier[-block_size:]
            del frontier[-block_size:]
            if screen:
                to_expand = list(
                    compress(to_expand, screen(np.array(to_expand), unvisited))
                )
        elif screen and unvisited[0] not in passed_prefilter:
            block = unvisited[:block_size]
            is_match = screen(block, unvisited)
            labels[block[~is_match]] = block[~is_match]
            passed_prefilter = set(block[is_match])
            unvisited = np.concatenate([block[is_match], unvisited[block_size:]])
        else:
            labels[unvisited[0]] = unvisited[0]
            to_expand = [unvisited[0]]
            unvisited = unvisited[1:]
    return labels


def to_uint64_matrix(payloads: Sequence[bytes]) -> np.ndarray:
    """Convert equal-length payloads to a uint64 matrix with one row per payload."""
    return np.frombuffer(b"".join(payloads), np.uint64).reshape(len(payloads), -1)

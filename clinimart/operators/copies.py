"""Deduplicate records using tasks whose size stays bounded as the table grows.

When nearly every row has a unique key, a plain aggregation holds a task's entire input in memory,
both before and after the shuffle. Spark sizes those tasks by compressed bytes, so they can reach
millions of rows. A shuffle to more than 200 partitions also buffers that input, so wide rows
should be shuffled only if their key is duplicated.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from clinimart.session import staged

ROWS_PER_TASK = 1 << 18
# A key is hot if it has over a quarter of a task's rows, as estimated from a sample.
SAMPLED_PER_TASK = 256
HOT_KEYS_PER_TASK = 4
# Maximum number of 64-bit words in the duplicate-key bitmap, which bounds its broadcast size.
MARK_WORDS = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


def merge_duplicates(
    rows: DataFrame,
    key: str,
    merge_fn: Transform | None = None,
    unique_fn: Transform | None = None,
) -> DataFrame:
    """Return the distinct rows, or apply ``merge_fn``, which must group by at least ``key``.

    Rows are counted first to choose the number of tasks, then repartitioned by key. Hot keys are
    instead pre-aggregated in their input partitions. Sampling affects only balance, not results.

    ``unique_fn`` is the non-aggregating equivalent of ``merge_fn`` for keys that occur once. When
    it is given, or for a plain distinct, those rows skip the shuffle. This takes an extra pass
    over the keys, so ``rows`` must be deterministic across reads.
    """
    if merge_fn is None:
        return merge_duplicates(
            rows, key, lambda rows: rows.distinct(), lambda rows: rows
        )
    tasks = _estimate_task_count(rows)
    if tasks == 1:
        return merge_fn(rows)
    hot_hashes = _find_hot_key_hashes(rows, key)
    if unique_fn is None:
        return _merge_partitioned(rows, key, merge_fn, tasks, hot_hashes)
    bitmap = broadcast(staged(_build_duplicate_bitmap(rows, key, tasks, hot_hashes)))
    word_index, bit_mask = _bitmap_position(rows[key])
    is_candidate = (bitmap.word == word_index) & (bitmap.bits.bitwiseAND(bit_mask) != 0)
    candidates = rows.join(bitmap, is_candidate, "left_semi")
    merged = _merge_partitioned(
        candidates, key, merge_fn, _estimate_task_count(candidates), hot_hashes
    )
    return unique_fn(rows.join(bitmap, is_candidate, "left_anti")).unionByName(merged)


def _estimate_task_count(rows: DataFrame) -> int:
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def _merge_partitioned(
    rows: DataFrame, key: str, merge_fn: Transform, tasks: int, hot_hashes: list[int]
) -> DataFrame:
    if not hot_hashes:
        return merge_fn(rows.repartition(tasks, key))
    is_hot = xxhash64(key).isin(hot_hashes)
    repartitioned = rows.filter(~is_hot).repartition(tasks, key)
    return merge_fn(repartitioned).unionByName(merge_fn(rows.filter(is_hot)))


def _build_duplicate_bitmap(
    rows: DataFrame, key: str, tasks: int, hot_hashes: list[int]
) -> DataFrame:
    """Build a bitmap of duplicate keys. A false positive only shuffles a row unnecessarily."""

    def find_duplicate_keys(keys: DataFrame) -> DataFrame:
        return keys.groupBy("key").count().filter(col("count") > 1)

    duplicate_keys = _merge_partitioned(
        rows.select(col(key).alias("key")),
        "key",
        find_duplicate_keys,
        tasks,
        hot_hashes,
    )
    word_index, bit_mask = _bitmap_position(col("key"))
    return duplicate_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the bitmap and its bit mask within that word."""
    key_hash = xxhash64(key)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return pmod(key_hash, lit(MARK_WORDS)), bit_mask


def _find_hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    key_hashes = rows.select(xxhash64(key).alias("digest"))
    counts = (
        key_hashes.sample(SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy("digest")
        .count()
    )
    hot_counts = counts.filter(col("count") > SAMPLED_PER_TASK / HOT_KEYS_PER_TASK)
    return [row.digest for row in hot_counts.collect()]

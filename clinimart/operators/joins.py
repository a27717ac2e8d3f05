"""Salted joins that distribute hot keys across tasks.

Adaptive query execution splits a join partition only when it is large in bytes. It can't detect a
small input that fans out into a huge output, such as joining all holders of the most common role
to everything that role grants. Use these joins when the join key is inherently skewed.
"""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# A key is hot if it has over 1/4 of a task's rows; each salt bucket gets about 1/16 of a task's.
HOT_KEYS_PER_TASK = 4
SALT_BUCKETS_PER_TASK = 16
TRACKED_PER_HOT_KEY = 16
MAX_TRACKED_KEYS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    counts: Row | None = None,
    multiplies: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` by the ``salt_by`` column.

    Only the ``lookup`` rows for hot keys are replicated. The salt is a hash of the data, so a
    retried task sends every row to the same partition. Scans the keys of ``df`` once before the
    join, unless the caller passes their :func:`key_frequency_sketch` result as ``counts``.

    Set ``multiplies`` for a fan-out join to also pin its partition count. Otherwise Spark would
    coalesce the small inputs, or broadcast one of them, leaving a few tasks to produce the output.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if counts is None:
        [counts] = df.agg(key_frequency_sketch(df.sparkSession, key)).first()
    num_buckets = _salt_buckets_per_key(counts, key, num_partitions)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), num_buckets).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    if multiplies:
        salted, replicated = (
            side.repartition(num_partitions, key, "_salt")
            for side in (salted, replicated)
        )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def balanced_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product, salting one side across all tasks and replicating the other.

    ``left`` is the salted side if it has enough rows to fill the partitions evenly.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_buckets = lit(SALT_BUCKETS_PER_TASK * num_partitions)
    to_salt, to_replicate = (
        (left, right)
        if left.count() > SALT_BUCKETS_PER_TASK * num_partitions
        else (right, left)
    )
    salted = to_salt.withColumn(
        "_part", pmod(xxhash64(*to_salt.columns), num_buckets).cast("int")
    )
    replicated = to_replicate.withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    joined = salted.repartition(num_partitions, "_part").join(
        replicated.repartition(num_partitions, "_part"), "_part"
    )
    return joined.select(*left.columns, *right.columns)


def key_frequency_sketch(spark: SparkSession, key: str) -> Column:
    """Build an aggregate of the row count and most frequent key hashes for :func:`salted_join`.

    Frequencies come from a fixed-size sketch. Its errors affect only balance, not results.
    """
    max_hot_keys = HOT_KEYS_PER_TASK * get_shuffle_partitions(spark)
    sizes = (
        min(size, MAX_TRACKED_KEYS)
        for size in (max_hot_keys, TRACKED_PER_HOT_KEY * max_hot_keys)
    )
    sketch = call_function("approx_top_k", xxhash64(key), *map(lit, sizes))
    return struct(F.count("*").alias("total"), sketch.alias("frequent"))


def _salt_buckets_per_key(counts: Row, key: str, num_partitions: int) -> Column:
    """Return the number of salt buckets each key needs to keep partitions roughly equal in size."""
    rows_per_task = counts.total / num_partitions
    bucket_size = max(1, rows_per_task / SALT_BUCKETS_PER_TASK)
    hot_threshold = max(1, rows_per_task / HOT_KEYS_PER_TASK)
    buckets_by_hash = {
        item: math.ceil(count / bucket_size)
        for item, count in counts.frequent
        if count > hot_threshold
    }
    key_hash = xxhash64(key)
    hot_hashes = lit(list(buckets_by_hash)).cast("array<long>")
    bucket_map = map_from_arrays(
        hot_hashes, lit(list(buckets_by_hash.values())).cast("array<int>")
    )
    # Spark scans maps linearly but uses a hash set for long IN lists, so most rows skip the map.
    return when(key_hash.isin(*buckets_by_hash), bucket_map[key_hash]).otherwise(1)

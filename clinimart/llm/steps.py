"""Helpers for multi-pass jobs: materialised intermediate tables and skew-tolerant aggregation."""

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clinimart.session import staged

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SALTS = 64
# Aggregates are broadcast if their key cardinality cannot exceed this.
BROADCAST_GROUPS = 1 << 16

_setting_lock = threading.Lock()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and have Spark clean up the upstream shuffle files.

    Later steps read the written files, so losing an executor never recomputes earlier stages.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return staged(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the thread that enabled the setting disables it, so the original value is always restored.
    """
    with _setting_lock:
        was_enabled = spark.conf.get(SHUFFLE_CLEANUP).lower() == "true"
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _setting_lock:
                spark.conf.set(SHUFFLE_CLEANUP, "false")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
    possible_groups: float = math.inf,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole group to one partition. Aggregates are
    combined map-side, then joined back on the keys and one of 64 salts, a hash of ``spread_by``;
    adaptive query execution can split these partitions further. A group's aggregates are replicated
    only for the salts present in its rows. Rows with a null key are dropped.

    ``possible_groups`` is an upper bound on key cardinality for any input. If it is small, the
    aggregates are materialised and broadcast, and the rows aren't shuffled at all.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if possible_groups <= BROADCAST_GROUPS:
        groups = rows.groupBy(*keys).agg(*agg_exprs)
        filtered_groups = stored(groups if having is None else groups.filter(having))
        # Take the keys from the aggregate side, so a later join on them sees only retained groups.
        return broadcast(filtered_groups).join(rows, list(keys))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(SALTS)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        *agg_exprs,
        bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
    )
    replicated_groups = (
        (groups if having is None else groups.filter(having))
        .withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
        .filter(bit_get("_salts", "_salt") == 1)
    )
    return salted.join(replicated_groups, [*keys, "_salt"]).drop("_salt", "_salts")

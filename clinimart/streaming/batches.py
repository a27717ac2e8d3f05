"""Helpers for streaming queries that update warehouse tables in micro-batches."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from clinimart.sources.warehouse import Warehouse

_partitions_lock = threading.Lock()


def start_micro_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a batch every ``interval`` (e.g. '1 minute'), or process available data and stop.

    The checkpoint is stored under the database location so it shares the tables' lifecycle.
    Spark replays interrupted batches, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_progress/{table}")
        .trigger(**trigger)
        .start()
    )


def get_affected_dates(events_df: DataFrame, max_offset: timedelta) -> DataFrame:
    """Return, as ``created_at``, every date overlapping an event's time +/- ``max_offset``."""
    start_date, end_date = (
        to_date(col("created_at") + lit(offset)) for offset in (-max_offset, max_offset)
    )
    return events_df.select(explode(sequence(start_date, end_date)).alias("created_at"))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Override the number of state store partitions for streams started in this context.

    Every partition is committed in every batch. The session default is sized for the largest
    table and would cause thousands of empty commits for a stream with little state.
    """
    config_key = "spark.sql.shuffle.partitions"
    with _partitions_lock:
        previous_value = spark.conf.get(config_key)
        spark.conf.set(config_key, partitions)
        try:
            yield
        finally:
            spark.conf.set(config_key, previous_value)

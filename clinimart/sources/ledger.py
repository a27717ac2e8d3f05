"""Batch-versioned tables that hold the state of an incremental job.

Each recent batch is stored in one of a fixed number of partitions of ``<table>_recent``. A retried
batch reads only earlier batches and overwrites its own partition, so retries are idempotent.
Before those partitions are reused, their rows are appended to ``<table>_history``, which is
partitioned by key range. History reads are pruned to the ranges present in the batch. The view
``<table>`` combines both tables and returns each row exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    to_date,
    unix_date,
)

from clinimart.functions.names import quoted
from clinimart.session import checkpointed
from clinimart.sources.warehouse import Warehouse

BATCH_COLUMN = "batch_id"
SLOT_COLUMN = "slot"
SEGMENT_COLUMN = "segment"
RECENT_BATCHES = 64
MAX_BROADCAST_KEYS = 2_000_000
IDS_PER_RANGE_BITS = 20
ID_SEGMENTS = 4096


def id_range(key: Column) -> Column:
    """Assign ranges of about a million IDs round-robin to a fixed number of partitions."""
    return pmod(shiftright(key, IDS_PER_RANGE_BITS), lit(ID_SEGMENTS)).cast("int")


def event_day(key: Column) -> Column:
    return unix_date(to_date(key))


@dataclass(frozen=True)
class Ledger:
    """A state table whose files are sorted by ``key``, an ID or timestamp column.

    ``segment`` maps a key to its partition in the history table.
    """

    warehouse: Warehouse
    table: str
    key: str
    segment: Callable[[Column], Column] = id_range

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, pruning history to the key ranges in ``keys_df`` if given."""
        recent_df = self.warehouse.read(self._recent).drop(SLOT_COLUMN)
        if not self.has_history():
            return recent_df
        history_df = self._history_near(keys_df).filter(
            ~col(BATCH_COLUMN).isin(self._recent_batches())
        )
        return recent_df.unionByName(history_df)

    def before(
        self, batch_id: int, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Like :meth:`read`, but only for batches before ``batch_id``; None if there are none."""
        recent_batch_ids = self._batches_up_to(batch_id)
        if (
            not any(recent_id < batch_id for recent_id in recent_batch_ids)
            and not self.has_history()
        ):
            return None
        return self.read(keys_df).filter(col(BATCH_COLUMN) < batch_id)

    def known(self, batch_id: int, df: DataFrame) -> DataFrame | None:
        """Return a superset of the rows from earlier batches whose key appears in ``df``.

        The keys of a small batch are broadcast to avoid shuffling the history. Larger batches
        are filtered by key range only, leaving exact matching to the caller's join.
        """
        if (previous_df := self.before(batch_id, df)) is None:
            return None
        row_count, min_key, max_key = df.agg(
            count("*"), F.min(self.key), F.max(self.key)
        ).first()
        previous_df = previous_df.filter(col(self.key).between(min_key, max_key))
        if row_count > MAX_BROADCAST_KEYS:
            return previous_df
        return previous_df.join(broadcast(df.select(self.key)), self.key, "left_semi")

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch and return the stored rows. Invalidates previously read DataFrames."""
        slot = batch_id % RECENT_BATCHES
        recent_batch_ids = self._batches_up_to(batch_id)
        if self.warehouse.exists(self._recent):
            # Truncate lineage, as the input may depend on the table being overwritten.
            df = checkpointed(df)
        if recent_batch_ids and max(recent_batch_ids) < batch_id - slot:
            self._move_to_history(recent_batch_ids)
        batch_df = df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
        stored_df = self.warehouse.overwrite_partition(
            self._recent,
            batch_df.sortWithinPartitions(BATCH_COLUMN, self.key),
            slot,
            SLOT_COLUMN,
            [BATCH_COLUMN],
        ).drop(SLOT_COLUMN)
        if not self.warehouse.exists(self.table):
            self._define_history_and_view(stored_df)
        return stored_df

    def write_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Deduplicate by key within and across batches, then write and return the new rows."""
        new_df = df.dropDuplicates([self.key])
        if (existing_df := self.known(batch_id, df)) is not None:
            new_df = new_df.join(existing_df, self.key, "left_anti")
        return self.write(batch_id, new_df)

    def has_history(self) -> bool:
        return bool(self.warehouse.partition_values(self._history, SEGMENT_COLUMN))

    def _move_to_history(self, batch_ids: list[int]) -> None:
        """Append recent rows to history, skipping any already archived by an interrupted run."""
        recent_df = self.warehouse.read(self._recent).drop(SLOT_COLUMN)
        archived_df = self._history_near(recent_df).filter(
            col(BATCH_COLUMN) >= min(batch_ids)
        )
        pending_df = self._with_segment(recent_df.exceptAll(archived_df)).hint(
            "rebalance", SEGMENT_COLUMN
        )
        self.warehouse.append(
            self._history, pending_df.sortWithinPartitions(SEGMENT_COLUMN, self.key)
        )

    def _history_near(self, keys_df: DataFrame | None) -> DataFrame:
        history_df = self.warehouse.read(self._history)
        if keys_df is not None:
            segments = (
                self._with_segment(keys_df).agg(collect_set(SEGMENT_COLUMN)).first()[0]
            )
            history_df = history_df.filter(col(SEGMENT_COLUMN).isin(segments))
        return history_df.drop(SEGMENT_COLUMN)

    def _with_segment(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SEGMENT_COLUMN, self.segment(col(self.key)))

    def _recent_batches(self) -> list[int]:
        return list(
            map(int, self.warehouse.partition_values(self._recent, BATCH_COLUMN))
        )

    def _batches_up_to(self, batch_id: int) -> list[int]:
        recent_batch_ids = self._recent_batches()
        if any(recent_id > batch_id for recent_id in recent_batch_ids):
            raise RuntimeError(
                f"table {self.table} is ahead of batch {batch_id}: progress is lost"
            )
        return recent_batch_ids

    def _define_history_and_view(self, df: DataFrame) -> None:
        self.warehouse.define(
            self._history, self._with_segment(df).schema, [SEGMENT_COLUMN]
        )
        view, recent_table, history_table = map(
            quoted, [self.table, self._recent, self._history]
        )
        columns = ", ".join(map(quoted, df.columns))
        self.warehouse.sql(
            f"""CREATE VIEW {view} AS
            SELECT {columns} FROM {recent_table}
            UNION ALL
            SELECT {columns} FROM {history_table}
            WHERE coalesce({BATCH_COLUMN} < (SELECT min({BATCH_COLUMN}) FROM {recent_table}), true)"""
        )

    @property
    def _recent(self) -> str:
        return f"{self.table}_recent"

    @property
    def _history(self) -> str:
        return f"{self.table}_history"

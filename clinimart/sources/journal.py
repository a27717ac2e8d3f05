"""An append-only table where jobs record their progress so that they can resume."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, desc, inline, lit, struct
from pyspark.sql.types import StructType

from clinimart.functions.dates import timestamp_literal
from clinimart.functions.names import ColumnLike
from clinimart.operators.columns import apply_equality_filters
from clinimart.sources.warehouse import Warehouse

PARTITION_COLUMNS = ("task_name", "token")
ENTRIES_TABLE = "entries"


def records(
    spark: SparkSession, schema_ddl: str, entries: list[Mapping[str, object]]
) -> DataFrame:
    """Build a single-partition DataFrame from a few status records; missing fields are null."""
    schema = StructType.fromDDL(schema_ddl)

    def to_struct(entry: Mapping[str, object]) -> Column:
        values = [entry.get(field.name) for field in schema]
        literals = [
            timestamp_literal(v) if isinstance(v, datetime) else lit(v) for v in values
        ]
        return struct(*literals).cast(schema)

    struct_array = array(*map(to_struct, entries)).cast(
        f"array<{schema.simpleString()}>"
    )
    return spark.range(1, numPartitions=1).select(inline(struct_array))


@dataclass(frozen=True)
class Journal:
    """An append-only log with ``task_name``, the given ``columns`` (DDL) and ``created_at``."""

    warehouse: Warehouse
    table: str
    columns: str

    def write(self, task_name: str, *entries: Mapping[str, object]) -> None:
        """Append entries to the task's partition; multiple processes can share a journal."""
        timestamp_field = {"created_at": datetime.now(UTC).replace(tzinfo=None)}
        entries_df = self._rows([{**entry, **timestamp_field} for entry in entries])
        self.warehouse.define(self.table, entries_df.schema, PARTITION_COLUMNS)
        self.warehouse.add_to_partition(
            self.table, entries_df, _build_partition_spec(task_name, ENTRIES_TABLE)
        )

    def claim(self, task_name: str, token: str) -> bool:
        """Try to claim an exclusive, single-use token and return whether this process got it."""
        self.warehouse.define(self.table, self._rows([]).schema, PARTITION_COLUMNS)
        return self.warehouse.claim_partition(
            self.table, _build_partition_spec(task_name, token)
        )

    def is_claimed(self, task_name: str, token: str) -> bool:
        return self.warehouse.has_partition(
            self.table, _build_partition_spec(task_name, token)
        )

    def entries(self, task_name: str | None = None) -> DataFrame:
        """Return the entries for one task, or for all tasks if ``task_name`` is None."""
        if not self.warehouse.exists(self.table):
            return self._rows([]).drop("token")
        journal_df = self.warehouse.read(self.table)
        return apply_equality_filters(
            journal_df, _build_partition_spec(task_name, ENTRIES_TABLE)
        ).drop("token")

    def last(self, task_name: str, *order_by: ColumnLike) -> Row | None:
        """Return the task's last entry when sorted by ``order_by``, or None if it has none."""
        if not self.warehouse.exists(self.table):
            return None
        return (
            self.entries(task_name)
            .orderBy(*[desc(sort_key) for sort_key in order_by])
            .first()
        )

    def _rows(self, entries: list[Mapping[str, object]]) -> DataFrame:
        schema_ddl = (
            f"{self.columns}, created_at timestamp_ntz, task_name string, token string"
        )
        return records(self.warehouse.spark, schema_ddl, entries)


def _build_partition_spec(task_name: str | None, token: str) -> dict[str, str]:
    return dict(zip(PARTITION_COLUMNS, [task_name, token]))

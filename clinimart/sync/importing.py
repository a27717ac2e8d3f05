"""Import tables from operational databases into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ByteType, FloatType, ShortType, StructField

from clinimart.collection.validation import (
    REJECT_REASON_COLUMN,
    LoadCounts,
    quarantine_table_name,
)
from clinimart.functions.conversions import TIMESTAMP_TYPES
from clinimart.functions.dates import truncate_to_seconds
from clinimart.functions.names import named
from clinimart.operators.conforming import conform_to_schema, first_unconvertible_column
from clinimart.sources.store import TableSource, TableStore
from clinimart.sources.warehouse import Warehouse
from clinimart.sync.loading import copy_into, load_rows
from clinimart.sync.task_log import TaskLog
from clinimart.sync.tasks import SyncTask, run_sync


def in_warehouse_types(rows: DataFrame) -> DataFrame:
    """Widen byte and short to int and float to double, and truncate timestamps to seconds.

    Decimals keep their precision.
    """

    def convert_column(field: StructField) -> Column:
        column = named(field.name)
        if isinstance(field.dataType, ByteType | ShortType):
            return column.cast("int")
        if isinstance(field.dataType, FloatType):
            return column.cast("double")
        return (
            truncate_to_seconds(column)
            if isinstance(field.dataType, TIMESTAMP_TYPES)
            else column
        )

    return rows.select(
        [convert_column(field).alias(field.name) for field in rows.schema]
    )


def import_table(
    source: TableSource,
    table: str,
    warehouse: Warehouse,
    target_table: str | None = None,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Import the selected columns and rows as a logged sync task and return the warehouse table."""
    target_table = target_table or table
    task = SyncTask(
        f"import_{target_table}",
        source,
        table,
        warehouse,
        target_table,
        mode=mode,
        condition=condition,
        columns=columns,
        prepare=in_warehouse_types,
    )
    run_sync(task, TaskLog(warehouse))
    return warehouse.read(target_table)


def import_typed(
    target: TableStore, table: str, rows: DataFrame, strict: bool = False
) -> LoadCounts:
    """Cast loosely typed rows to an existing table's schema and append them.

    A row with a value that can't be cast is quarantined unchanged, with the name of the first
    invalid column. If ``strict``, any such value fails the load before anything is written.
    """
    if strict:
        return LoadCounts(accepted=copy_into(target, table, rows).written_rows)
    schema = target.schema_of(table)
    reject_reason = first_unconvertible_column(rows.schema, schema)
    load_result = copy_into(
        target, table, conform_to_schema(rows.filter(reject_reason.isNull()), schema)
    )
    invalid_df = rows.withColumn(REJECT_REASON_COLUMN, reject_reason).dropna(
        subset=REJECT_REASON_COLUMN
    )
    quarantine_result = load_rows(target, quarantine_table_name(table), invalid_df)
    return LoadCounts(load_result.written_rows, quarantine_result.written_rows)

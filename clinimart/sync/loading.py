"""Load rows into a table in any store, matching columns by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clinimart.operators.conforming import (
    conform_to_schema,
    find_extra_fields,
    validate_convertible,
)
from clinimart.sources.store import MissingTable, TableStore


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. ``written_rows`` is counted in the target table."""

    written_rows: int
    added_columns: tuple[str, ...] = ()


def load_rows(
    target: TableStore,
    table: str,
    df: DataFrame,
    replace: bool = False,
    evolve: bool = True,
) -> LoadResult:
    """Append to a table, or overwrite it if ``replace``, casting values to the table's schema.

    With ``evolve``, a missing table is created and missing columns are added; without it, both
    raise an error. Columns are never dropped or retyped. All validation precedes the first write.
    """
    if not target.exists(table):
        if not evolve:
            raise MissingTable(table)
        target.recreate(table, df)
        return LoadResult(target.count(table))

    schema = target.schema_of(table)
    new_fields = find_extra_fields(df.schema, schema) if evolve else []
    conformed_df = conform_to_schema(df, StructType([*schema, *new_fields]))
    validate_convertible(df, schema)
    if new_fields:
        target.add_columns(table, new_fields)
    if replace:
        baseline_count = 0
        target.overwrite(table, conformed_df)
    else:
        baseline_count = target.count(table)
        target.append(table, conformed_df)
    return LoadResult(
        target.count(table) - baseline_count, tuple(field.name for field in new_fields)
    )


def copy_into(target: TableStore, table: str, df: DataFrame) -> LoadResult:
    """Append to an existing table without schema evolution."""
    return load_rows(target, table, df, evolve=False)

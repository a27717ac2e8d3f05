"""Export warehouse tables and query results to the serving store used by dashboards."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from clinimart.arguments import validate_choice, validate_snapshot_date
from clinimart.operators.columns import stringify_columns
from clinimart.session import run_in_parallel, staged
from clinimart.sources.journal import records
from clinimart.sources.store import RowCountMismatchError, TableSource, TableStore
from clinimart.sources.warehouse import Warehouse
from clinimart.sync.loading import LoadResult, load_rows

SERVING_PREFIX = "ads_"
TEXT_COLUMN_WIDTH = 500
IF_EXISTS_MODES = ("replace", "append", "fail")
STATUS_COLUMNS = """
    table_name string, status string, target_table string, total_rows bigint,
    inserted_rows bigint, error_message string"""


class TableExistsError(RuntimeError):
    """Raised when the target table exists and ``if_exists`` is 'fail'."""


@dataclass(frozen=True)
class ExportResult:
    """Source and inserted row counts, which must match."""

    total_rows: int
    inserted_rows: int

    def __post_init__(self) -> None:
        if self.inserted_rows != self.total_rows:
            raise RowCountMismatchError(
                f"sent {self.total_rows} rows, but {self.inserted_rows} arrived"
            )


@dataclass(frozen=True)
class ExportReport:
    statuses: DataFrame
    succeeded: bool


def publish(serving: TableStore, table: str, df: DataFrame) -> ExportResult:
    """Overwrite a serving table with already materialized rows and verify the row count."""
    return ExportResult(
        df.count(), load_rows(serving, table, df, replace=True).written_rows
    )


def replace_snapshot(
    warehouse: Warehouse, table: str, df: DataFrame, dt: str
) -> ExportResult:
    """Overwrite only the ``dt`` snapshot partition of a table and verify the row count."""
    total_rows = df.count()
    return ExportResult(
        total_rows,
        warehouse.overwrite_partition(table, df, validate_snapshot_date(dt)).count(),
    )


def export_tables(
    source: TableSource,
    serving: TableStore,
    tables: Sequence[str] | None = None,
    prefix: str = SERVING_PREFIX,
    dt: str | None = None,
) -> ExportReport:
    """Recreate serving copies of the given tables (default: all), isolating failures per table."""

    def export_table(table: str) -> dict[str, object]:
        target_table = prefix + table
        try:
            source_df = source.scan(table, dt=dt)
            total_rows = source_df.count()
            serving.recreate(target_table, source_df)
            counts = ExportResult(total_rows, serving.count(target_table))
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            return {"table_name": table, "status": "failed", "error_message": message}
        result = {
            "table_name": table,
            "status": "success",
            "target_table": target_table,
        }
        return result | asdict(counts)

    selected_tables = list(dict.fromkeys(tables)) if tables else source.names()
    results = run_in_parallel(source.spark, export_table, selected_tables)
    succeeded = all(result["status"] == "success" for result in results)
    return ExportReport(records(source.spark, STATUS_COLUMNS, results), succeeded)


def export_as_text(
    source: TableSource,
    table: str,
    serving: TableStore,
    dt: str | None = None,
    truncate: bool = False,
) -> LoadResult:
    """Append one or all snapshots as strings; ``truncate`` overwrites the target instead."""
    return load_rows(
        serving, table, stringify_columns(source.scan(table, dt=dt)), replace=truncate
    )


def export_clipped(
    source: TableSource, table: str, serving: TableStore, width: int = TEXT_COLUMN_WIDTH
) -> ExportResult:
    """Recreate the serving copy as strings truncated to ``width``, adding an ``export_id``."""
    source_df = source.read(table)
    export_id = (monotonically_increasing_id() + 1).alias("export_id")
    truncated_df = stringify_columns(source_df, width).select(export_id, "*")
    serving.tuned(text_length=width).recreate(SERVING_PREFIX + table, truncated_df)
    return ExportResult(source_df.count(), serving.count(SERVING_PREFIX + table))


def export_query(
    warehouse: Warehouse,
    statement: str,
    serving: TableStore,
    table: str,
    if_exists: str = "replace",
) -> ExportResult:
    """Write a SQL query's result to a table, replacing spaces in column names with underscores.

    The result is fully materialized once before the target is modified, so a failed query leaves
    the existing table intact, and a query that reads the target sees its previous rows.
    """
    mode = validate_choice("if_exists", if_exists, IF_EXISTS_MODES)
    if mode == "fail" and serving.exists(table):
        raise TableExistsError(f"table {table} already exists")
    result_df = warehouse.query(statement)
    staged_df = staged(
        result_df.toDF(*[name.replace(" ", "_") for name in result_df.columns])
    )
    if mode == "append":
        return ExportResult(
            staged_df.count(), load_rows(serving, table, staged_df).written_rows
        )
    serving.recreate(table, staged_df)
    return ExportResult(staged_df.count(), serving.count(table))

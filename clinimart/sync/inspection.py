"""Table inspection: previews, ad-hoc SQL and exact row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, collect_list, count, inline, lit, struct

from clinimart.arguments import validate_range
from clinimart.functions.measures import zero_if_null
from clinimart.operators.totals import stack
from clinimart.session import run_in_parallel
from clinimart.sources.journal import records
from clinimart.sources.store import TableSource
from clinimart.sources.warehouse import Warehouse

MAX_PREVIEW_ROWS = 1000


def preview(source: TableSource, table: str, limit: int = 50) -> DataFrame:
    """Return up to ``limit`` arbitrary rows with the table's schema, avoiding a full scan."""
    return source.read(table).limit(validate_range("limit", limit, 1, MAX_PREVIEW_ROWS))


def run_sql(
    warehouse: Warehouse, statement: str, limit: int = 100, allow_writes: bool = False
) -> DataFrame:
    """Run an ad-hoc SQL statement and return its first ``limit`` rows, preserving their order.

    Raises if the statement is invalid, or if it modifies data and ``allow_writes`` is not set.
    """
    validate_range("limit", limit, 1, MAX_PREVIEW_ROWS)
    result_df = warehouse.sql(statement) if allow_writes else warehouse.query(statement)
    return result_df.limit(limit)


def get_row_counts(
    source: TableSource, tables: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Return the exact row count of each table, computed in a single query plan."""

    def count_rows(table: str) -> DataFrame:
        return source.read(table).agg(
            lit(table).alias("table_name"), count("*").alias(count_column)
        )

    count_dfs = run_in_parallel(source.spark, count_rows, dict.fromkeys(tables))
    return stack(
        count_dfs
        or [records(source.spark, f"table_name string, {count_column} bigint", [])]
    )


def census(
    source: TableSource, tables: Sequence[str] | None = None, pattern: str = "*"
) -> DataFrame:
    """Return row counts for the given tables, or those matching ``pattern``, plus a 'total' row."""
    counts_df = get_row_counts(source, tables or source.matching(pattern))
    table_counts = collect_list(struct("table_name", "row_count"))
    total_row = struct(
        lit("total").alias("table_name"),
        zero_if_null(F.sum("row_count")).alias("row_count"),
    )
    return counts_df.agg(array_append(table_counts, total_row).alias("lines")).select(
        inline("lines")
    )

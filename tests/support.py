"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinimart.sources.schemas import TABLE_COLUMNS


def get_test_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = StructType.fromDDL(ddl)
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every source table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table, ddl in TABLE_COLUMNS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or a known table name; missing values are null."""
    schema = TABLE_COLUMNS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run small queries in a thread pool; a query's error is raised by its ``Future.result()``."""

    def collect_rows(query: Callable) -> list[dict]:
        return query(spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(collect_rows, query) for name, query in queries.items()
        }


def run_duckdb(statement: str, data_dir: str) -> list[dict]:
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and tiny float differences."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    sorted_actual, sorted_expected = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(sorted_actual, sorted_expected):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow().to_pylist(), run_duckdb(statement, data_dir))


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return a DataFrame that raises during evaluation on any row matching ``condition``."""
    return df.where(when(condition, raise_error("stopped")).otherwise(True))


@contextmanager
def stopping_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Patch a method to raise and expect the block to fail; ``after`` runs the original first."""
    original_method = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(owner, method, failing_method)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if "== Initial Plan ==" in line and initial_plan_depth is None:
            initial_plan_depth = depth
        elif initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right

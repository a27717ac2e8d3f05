"""Read-only access to a folder of tables stored as ``<table>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clinimart.paths import resolve_absolute_path, list_folder, path_exists
from clinimart.sources.deliveries import Delivery
from clinimart.sources.schemas import TABLE_COLUMNS, schema_of
from clinimart.sources.store import MissingTable, TableSource
from clinimart.sources.warehouse import Warehouse

SUFFIX = ".parquet"


def get_table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}{SUFFIX}"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a service table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_COLUMNS[table]).parquet(
        get_table_path(data_dir, table)
    )


def get_table_delivery(data_dir: str, table: str) -> Delivery:
    """Return a table's files as a ``Delivery`` for ingestion."""
    return Delivery(get_table_path(data_dir, table), "parquet", TABLE_COLUMNS[table])


def register_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str]
) -> Warehouse:
    """Register tables from the folder so SQL can query them by name, without copying data."""
    for table in tables:
        declared_schema = schema_of(table) if table in TABLE_COLUMNS else None
        warehouse.attach(table, get_table_path(data_dir, table), declared_schema)
    return warehouse


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A table source for jobs that need to infer the actual schema from the Parquet files."""

    spark: SparkSession
    path: str

    @property
    def address(self) -> str:
        return resolve_absolute_path(self.spark, self.path)

    def names(self) -> list[str]:
        file_names = list_folder(self.spark, self.path)
        return sorted(
            name.removesuffix(SUFFIX) for name in file_names if name.endswith(SUFFIX)
        )

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, get_table_path(self.path, table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise MissingTable(table)
        return self.spark.read.parquet(get_table_path(self.path, table))

"""A database of Parquet tables in the Spark catalog, such as a Hive metastore."""

import re
import threading
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from hashlib import sha256
from posixpath import basename
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from clinimart.functions.names import named, quoted
from clinimart.operators.conforming import validate_schema
from clinimart.paths import (
    resolve_absolute_path,
    move_files,
    list_folder,
    allocate_owned_folder,
    path_exists,
    remove_own_folder,
)
from clinimart.session import allocate_scratch_folder, staged, register_scratch_cleanup
from clinimart.sources.store import MissingTable, TableStore

VERSIONS_FOLDER = "_versions"
DEFAULT_RETENTION = timedelta(hours=24)

_current_database_lock = threading.Lock()
_definition_lock = threading.Lock()
_versions_lock = threading.Lock()


@dataclass(frozen=True)
class Warehouse(TableStore):
    """A table store backed by a Spark catalog database.

    ``retention`` is how long superseded table versions are kept for in-flight queries.
    """

    spark: SparkSession
    database: str
    retention: timedelta = field(default=DEFAULT_RETENTION, compare=False)
    before_publish: Callable[[], object] | None = field(
        default=None, repr=False, compare=False
    )
    _current: dict[str, str] = field(default_factory=dict, repr=False, compare=False)
    _superseded: deque[tuple[float, str]] = field(
        default_factory=deque, repr=False, compare=False
    )

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Self:
        """Open the database, creating it if it is missing."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if location:
            absolute_path = resolve_absolute_path(spark, location)
            spark.sql(f"{statement} LOCATION :location", {"location": absolute_path})
        else:
            spark.sql(statement)
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "scratch") -> Self:
        """Create an empty temporary database in the cluster's shared folder."""
        folder = allocate_scratch_folder(spark, purpose)
        database = folder.rpartition("/")[2]
        register_scratch_cleanup(
            spark.sql, f"DROP DATABASE IF EXISTS {quoted(database)} CASCADE"
        )
        return cls.create(spark, database, folder)

    @property
    def address(self) -> str:
        return self.database.lower()

    @cached_property
    def location(self) -> str:
        uri = self.spark.catalog.getDatabase(quoted(self.database)).locationUri
        return unquote(uri).rstrip("/")

    def names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise MissingTable(table)
        # Other sessions write these tables too, and Spark caches file listings per session.
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this database."""
        catalog = self.spark.catalog
        with _current_database_lock:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(quoted(self.database))
            try:
                return self.spark.sql(statement)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def query(self, statement: str) -> DataFrame:
        """Like :meth:`sql`, but read-only: mutating statements fail to parse."""
        if not re.match(r"\s*(show|desc|describe|explain)\b", statement, re.IGNORECASE):
            self.sql(f"DESCRIBE QUERY {statement}")
        return self.sql(statement)

    def attach(self, table: str, path: str, schema: StructType | None = None) -> None:
        """Register Parquet files as an external table without copying them."""
        # The catalog would treat a missing path as an empty table.
        if not path_exists(self.spark, path):
            raise MissingTable(table)
        absolute_path = resolve_absolute_path(self.spark, path)
        self.spark.catalog.createTable(
            self._qualified(table), absolute_path, "parquet", schema
        )

    def define(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        overwrite_mode: str = "static",
    ) -> None:
        """Create an empty table if it doesn't exist.

        The partition overwrite mode is stored as a table option, independent of session config.
        """
        partition_columns = ", ".join(quoted(name) for name in partition_by)
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({schema.toNullable().toDDL()})"
            f" USING parquet OPTIONS (partitionOverwriteMode '{overwrite_mode}')"
            + (f" PARTITIONED BY ({partition_columns})" if partition_columns else "")
        )
        with _definition_lock:
            self.spark.sql(statement)

    def recreate(self, table: str, rows: DataFrame) -> None:
        version_path = self._written(table, rows)
        if self.exists(table):
            if not self._can_swap(table) or self.read(table).dtypes != rows.dtypes:
                self.spark.sql(f"DROP TABLE {self._qualified(table)}")
        # Spark can't create a managed table in a location with files left by a previous table.
        if not list_folder(self.spark, self._home_of(table)):
            self.define(table, rows.schema)
        self._publish(table, version_path, rows.schema)

    def append(self, table: str, rows: DataFrame) -> None:
        rows = self._in_table_order(table, rows)
        if self.before_publish:
            rows = staged(rows)
            self._may_publish()
        rows.write.insertInto(self._qualified(table))

    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Replace all rows. Partitioned tables can't be swapped, so their data is staged first."""
        if self._can_swap(table):
            self.swap(table, rows)
            return
        if self._overwrites_by_partition(table):
            raise ValueError(
                f"overwriting {table} in dynamic mode would leave old partitions"
            )
        rows = staged(self._in_table_order(table, rows))
        self._may_publish()
        rows.write.insertInto(self._qualified(table), overwrite=True)

    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        columns_ddl = StructType(list(fields)).toNullable().toDDL()
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({columns_ddl})"
        )

    def overwrite_partition(
        self,
        table: str,
        rows: DataFrame,
        value: str | int,
        partition_column: str = "dt",
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a single partition with ``rows`` and return its stored contents.

        Empty input clears the partition. Files in other partitions are unaffected.
        """
        self.define(
            table,
            rows.withColumn(partition_column, lit(value)).schema,
            [partition_column, *then_by],
        )
        partition_spec = ", ".join(
            [f"{quoted(partition_column)} = :value", *map(quoted, then_by)]
        )
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self._qualified(table)}"
            f" PARTITION ({partition_spec}) BY NAME SELECT * FROM {{rows}}",
            {"value": value},
            rows=rows.drop(partition_column),
        )
        return self.read(table).filter(col(partition_column) == value)

    def overwrite_partitions(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> None:
        """Overwrite only the partitions present in ``rows``, which may be read from this table.

        Unlike appends, these writes can run concurrently as long as their partitions are disjoint.
        """
        self.define(table, rows.schema, partition_by, overwrite_mode="dynamic")
        if not self._overwrites_by_partition(table):
            raise ValueError(
                f"table {table} isn't defined for replacing single partitions"
            )
        self._in_table_order(table, rows).write.insertInto(
            self._qualified(table), overwrite=True
        )

    def swap(self, table: str, rows: DataFrame) -> None:
        """Atomically replace all rows, so readers see either the old version or the new one.

        The rows, which may be read from the table itself, are written to a new folder, and a
        single catalog update switches the table location. A long-running job, such as a stream,
        deletes its own versions once they have been superseded for the ``retention`` period.
        """
        if self.exists(table):
            if not self._can_swap(table):
                raise ValueError(
                    f"table {table} must be an unpartitioned Parquet table"
                )
            rows = self._in_table_order(table, rows)
        self._publish(table, self._written(table, rows), rows.schema)

    def unused_versions(self, table: str) -> list[str]:
        """List the unreferenced version folders of a swapped table, written by any process.

        They are safe to delete once no query is reading them and no job is replacing the table.
        """
        if not self._can_swap(table):
            return []
        current_path = self._details(table)["Location"]
        versions_root = self._versions_of(table)
        folders = [
            f"{versions_root}/{name}" for name in list_folder(self.spark, versions_root)
        ]
        if folders and list_folder(self.spark, self._home_of(table)):
            folders.append(self._home_of(table))
        return [
            folder for folder in folders if basename(folder) != basename(current_path)
        ]

    def new_folder(self, table: str) -> str:
        """Allocate a unique path in the database for a table's new data files."""
        return allocate_owned_folder(self._versions_of(table), "version")

    def attach_partition(
        self,
        table: str,
        schema: StructType,
        path: str,
        value: int,
        partition_column: str,
    ) -> None:
        """Register existing Parquet files as an integer-valued partition without copying them."""
        self.define(
            table,
            StructType([*schema]).add(partition_column, "integer"),
            [partition_column],
        )
        validate_schema(table, self.schema_of(table), schema)
        alter_table = f"ALTER TABLE {self._qualified(table)}"
        partition_clause = f"PARTITION ({quoted(partition_column)} = :value)"
        params = {"value": value, "path": path}
        self.spark.sql(
            f"{alter_table} ADD IF NOT EXISTS {partition_clause} LOCATION :path", params
        )
        self.spark.sql(f"{alter_table} {partition_clause} SET LOCATION :path", params)

    def add_to_partition(
        self, table: str, rows: DataFrame, partition_spec: dict[str, str]
    ) -> None:
        """Append to a single partition. Safe for concurrent use by multiple processes."""
        spec_hash = sha256(repr(partition_spec).encode()).hexdigest()
        partition_path = f"{self._home_of(table)}/{spec_hash}"
        staging_path = self.new_folder(table)
        rows.drop(*partition_spec).write.parquet(staging_path)
        move_files(self.spark, staging_path, partition_path)
        statement = f"ALTER TABLE {self._qualified(table)} ADD IF NOT EXISTS {_build_partition_clause(partition_spec)}"
        self.spark.sql(
            f"{statement} LOCATION :home", {**partition_spec, "home": partition_path}
        )

    def claim_partition(self, table: str, partition_spec: dict[str, str]) -> bool:
        """Add an empty partition unless it exists. The catalog lets only one caller succeed."""
        try:
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD {_build_partition_clause(partition_spec)}",
                partition_spec,
            )
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            return False
        return True

    def has_partition(self, table: str, partition_spec: dict[str, str]) -> bool:
        statement = f"SHOW PARTITIONS {self._qualified(table)} {_build_partition_clause(partition_spec)}"
        return (
            self.exists(table)
            and not self.spark.sql(statement, partition_spec).isEmpty()
        )

    def partition_values(self, table: str, column: str) -> list[str]:
        """List a partition column's values from catalog metadata; empty if the table is missing."""
        if not self.exists(table):
            return []
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._qualified(table)}"
        ).collect()
        specs = (
            dict(part.split("=") for part in row[0].split("/")) for row in partitions
        )
        return sorted({unquote(spec[column]) for spec in specs})

    def _home_of(self, table: str) -> str:
        return f"{self.location}/{table.lower()}"

    def _versions_of(self, table: str) -> str:
        return f"{self.location}/{VERSIONS_FOLDER}/{table.lower()}"

    def _can_swap(self, table: str) -> bool:
        details = self._details(table)
        is_partitioned_or_bucketed = (
            "# Partition Information" in details or "Num Buckets" in details
        )
        return details.get("Provider") == "parquet" and not is_partitioned_or_bucketed

    def _written(self, table: str, rows: DataFrame) -> str:
        version_path = self.new_folder(table)
        try:
            rows.write.parquet(version_path)
            self._may_publish()
        except Exception:
            remove_own_folder(self.spark, version_path)
            raise
        return version_path

    def _publish(self, table: str, version_path: str, schema: StructType) -> None:
        if self.exists(table):
            statement = f"ALTER TABLE {self._qualified(table)} SET LOCATION :path"
            self.spark.sql(statement, {"path": version_path})
        else:
            self.attach(table, version_path, schema)
        with _versions_lock:
            now = time.monotonic()
            if table in self._current:
                expiry = now + self.retention.total_seconds()
                self._superseded.append((expiry, self._current[table]))
            self._current[table] = version_path
            while self._superseded and self._superseded[0][0] < now:
                remove_own_folder(self.spark, self._superseded.popleft()[1])

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def _in_table_order(self, table: str, rows: DataFrame) -> DataFrame:
        """Reorder columns to match the table, since Spark inserts by position."""
        return rows.select([named(name) for name in self.read(table).columns])

    def _overwrites_by_partition(self, table: str) -> bool:
        """Return whether the table is partitioned and uses dynamic partition overwrite."""
        details = self._details(table)
        options = details.get("Storage Properties", "")
        mode_match = re.search(r"partitionOverwriteMode=(\w+)", options, re.IGNORECASE)
        mode = (
            mode_match[1]
            if mode_match
            else self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        )
        return "# Partition Information" in details and mode.lower() == "dynamic"

    def _details(self, table: str) -> dict[str, str]:
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._qualified(table)}")
        return {row.col_name: row.data_type for row in details_df.collect()}


def _build_partition_clause(partition_spec: dict[str, str]) -> str:
    """Build a PARTITION clause with a named parameter marker for each value."""
    return (
        "PARTITION (" + ", ".join(f"{name} = :{name}" for name in partition_spec) + ")"
    )

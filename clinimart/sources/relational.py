"""JDBC table store for relational databases such as MySQL and PostgreSQL.

Executors read from and write to the database directly. Column types and most statements come
from Spark's JDBC dialects, so any database with a dialect is supported.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DayTimeIntervalType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    YearMonthIntervalType,
)

from clinimart.functions.conversions import NESTED_TYPES, cast_to_string
from clinimart.functions.names import named, quoted
from clinimart.operators.ranges import (
    choose_split_column,
    compute_split_points,
    split_by_ranges,
)
from clinimart.operators.totals import stack
from clinimart.paths import make_unique_name
from clinimart.session import staged
from clinimart.sources.store import (
    DEFAULT_BATCH_SIZE,
    RowCountMismatchError,
    MissingTable,
    TableStore,
)

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
TYPES_SENT_AS_TEXT = (
    *NESTED_TYPES,
    DayTimeIntervalType,
    YearMonthIntervalType,
    NullType,
)
MAX_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class RelationalDatabase(TableStore):
    """A table store backed by a single database schema.

    ``options`` holds additional JDBC options, such as user and password. ``connections`` limits
    the number of concurrent tasks using the database. ``column_types`` overrides the dialect's
    type mapping for new tables. ``split_by`` maps each table to the numeric, temporal or string
    column used to partition reads. It defaults to the first integer column, falling back to a
    temporal or other numeric column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = DEFAULT_BATCH_SIZE
    text_length: int | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    split_by: Mapping[str, str] = field(default_factory=dict)
    before_publish: Callable[[], object] | None = field(
        default=None, repr=False, compare=False
    )

    @property
    def address(self) -> str:
        return f"{self.url}#{self.schema or ''}"

    def tuned(
        self, batch_size: int | None = None, text_length: int | None = None
    ) -> Self:
        return replace(
            self,
            batch_size=batch_size or self.batch_size,
            text_length=text_length or self.text_length,
        )

    def names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        return sorted(row.tableName for row in tables)

    def exists(self, table: str) -> bool:
        return table.lower() in map(str.lower, self.names())

    def schema_of(self, table: str) -> StructType:
        return self.spark.table(self._qualified(table)).schema

    def count(self, table: str) -> int:
        return self.spark.table(self._qualified(table)).count()

    def read(self, table: str) -> DataFrame:
        return self._filtered(table, lit(True))

    def _filtered(self, table: str, condition: Column) -> DataFrame:
        """Read matching rows in parallel, deriving partition bounds from the filtered data."""
        qualified_name = self._qualified(table)
        df = self.spark.table(qualified_name).filter(condition)
        split_column = self.split_by.get(table) or choose_split_column(df.schema)
        if split_column is None:
            return df
        if not isinstance(df.schema[split_column].dataType, IntegralType):
            return stack(
                split_by_ranges(
                    df,
                    split_column,
                    compute_split_points(df, split_column, self.connections),
                )
            )
        lower_bound, upper_bound = df.agg(
            F.min(named(split_column)), F.max(named(split_column))
        ).first()
        if lower_bound is None:
            return df
        partition_options = {
            "partitionColumn": split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        reader = self.spark.read.options(
            **partition_options, numPartitions=self.connections
        )
        return reader.table(qualified_name).filter(condition)

    def recreate(self, table: str, rows: DataFrame) -> None:
        """Load a staging table, then rename it to replace the target."""
        with self._uploaded(rows) as staging_table:
            if not self.text_length and not self.column_types:
                self._take_over(staging_table, table)
                return
            with self._temporary(self._declarations(rows.schema)) as typed_table:
                self._move_in(staging_table, typed_table, rows.columns)
                self._take_over(typed_table, table)

    def append(self, table: str, rows: DataFrame) -> None:
        with self._uploaded(rows) as staging_table:
            self._move_in(staging_table, table, rows.columns)

    def overwrite(self, table: str, rows: DataFrame) -> None:
        with self._uploaded(rows) as staging_table:
            self._move_in(staging_table, table, rows.columns, clear=True)

    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        columns_ddl = self._declarations(fields)
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({columns_ddl})"
        )

    @contextmanager
    def _uploaded(self, rows: DataFrame) -> Iterator[str]:
        """Yield the name of a staging table that contains each input row exactly once.

        Tasks commit independently, so a retry after executor loss can insert duplicates.
        The row count is therefore validated, and the upload is retried on a mismatch.
        """
        string_casts = {
            column.name: cast_to_string(named(column.name), column.dataType)
            for column in rows.schema
            if isinstance(column.dataType, TYPES_SENT_AS_TEXT)
        }
        staged_df = staged(rows.withColumns(string_casts))
        with self._temporary(staged_df.schema.toDDL()) as staging_table:
            expected_count = staged_df.count()
            for _ in range(MAX_UPLOAD_ATTEMPTS):
                self._send(staged_df, staging_table)
                if self.count(staging_table) == expected_count:
                    break
            else:
                raise RowCountMismatchError(
                    f"the database didn't receive exactly {expected_count} rows"
                )
            self._may_publish()
            yield staging_table

    @contextmanager
    def _temporary(self, columns_ddl: str) -> Iterator[str]:
        table = make_unique_name("upload")
        self._create(table, columns_ddl)
        try:
            yield table
        finally:
            if self.exists(table):
                self.spark.sql(f"DROP TABLE {self._qualified(table)}")

    def _send(self, rows: DataFrame, staging_table: str) -> None:
        rows.coalesce(self.connections).writeTo(
            self._qualified(staging_table)
        ).overwrite(lit(True))

    def _move_in(
        self, staging_table: str, table: str, columns: list[str], clear: bool = False
    ) -> None:
        """Load the target in a single transaction so dashboards never see a partial load."""
        target = self._in_sql(self._stored_name(table))
        column_list = ", ".join(map(self._quote, columns))
        insert_sql = f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {self._in_sql(staging_table)}"
        self._in_one_transaction(
            [f"DELETE FROM {target}", insert_sql] if clear else [insert_sql]
        )

    def _take_over(self, staging_table: str, table: str) -> None:
        """Rename the staging table to ``table``, dropping the old table only after the swap."""
        backup_table = make_unique_name("retired")
        renames = (
            [(self._stored_name(table), backup_table)] if self.exists(table) else []
        )
        drop_statements = (
            [f"DROP TABLE {self._in_sql(backup_table)}"] if renames else []
        )
        renames.append((staging_table, table))
        if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")):
            # MySQL and MariaDB auto-commit DDL, but can rename multiple tables atomically.
            rename_clauses = ", ".join(
                f"{self._in_sql(old)} TO {self._in_sql(new)}" for old, new in renames
            )
            rename_statements = [f"RENAME TABLE {rename_clauses}"]
        else:
            is_derby = self.url.startswith("jdbc:derby")
            template = (
                "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
            )
            rename_statements = [
                template.format(self._in_sql(old), self._quote(new))
                for old, new in renames
            ]
        self._in_one_transaction([*rename_statements, *drop_statements])

    def _quote(self, name: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(name)

    def _in_sql(self, table: str) -> str:
        """Return the table identifier, quoted for the database's SQL dialect."""
        return ".".join(
            map(self._quote, [self.schema, table] if self.schema else [table])
        )

    def _in_one_transaction(self, statements: list[str]) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @cached_property
    def _namespace(self) -> str:
        """Register the database as a Spark catalog and return the schema's namespace."""
        catalog = make_unique_name("relational")
        catalog_options = {
            "url": self.url,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "preferTimestampNTZ": "true",
            # Restrict MySQL table listings to the database in the URL; other drivers ignore this.
            "nullCatalogMeansCurrent": "true",
            **self.options,
        }
        self.spark.conf.set(f"spark.sql.catalog.{catalog}", JDBC_CATALOG)
        for key, value in catalog_options.items():
            self.spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", str(value))
        return f"{catalog}.{quoted(self.schema)}" if self.schema else catalog

    def _stored_name(self, table: str) -> str:
        """Resolve a table name case-insensitively, preferring an exact match.

        Databases differ in how they case-fold unquoted identifiers.
        """
        matches = [name for name in self.names() if name.lower() == table.lower()]
        if not matches:
            raise MissingTable(table)
        return table if table in matches else matches[0]

    def _qualified(self, table: str) -> str:
        return f"{self._namespace}.{quoted(self._stored_name(table))}"

    def _create(self, table: str, columns_ddl: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self._namespace}.{quoted(table)} ({columns_ddl})"
        )

    def _declarations(self, fields: Sequence[StructField]) -> str:
        text_type = f"varchar({self.text_length})" if self.text_length else "string"

        def get_sql_type(column: StructField) -> str:
            is_text = isinstance(column.dataType, (StringType, *TYPES_SENT_AS_TEXT))
            default_type = text_type if is_text else column.dataType.simpleString()
            return self.column_types.get(column.name, default_type)

        return ", ".join(
            f"{quoted(column.name)} {get_sql_type(column)}" for column in fields
        )

"""Table read and write interfaces that let jobs run against any storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from fnmatch import fnmatchcase
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from clinimart.functions.names import named

DEFAULT_BATCH_SIZE = 1000


class MissingTable(LookupError):
    def __init__(self, table: str) -> None:
        super().__init__(f"table {table} doesn't exist")


class RowCountMismatchError(RuntimeError):
    """Raised when a row count differs from the expected count."""


class TableSource(ABC):
    """A read-only collection of tables."""

    spark: SparkSession

    @property
    @abstractmethod
    def address(self) -> str:
        """Unique identifier of this source. URLs may contain passwords: don't persist or log it."""

    @abstractmethod
    def names(self) -> list[str]:
        """Return all table names, sorted."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table's current contents, or raise :class:`MissingTable`."""

    def schema_of(self, table: str) -> StructType:
        return self.read(table).schema

    def count(self, table: str) -> int:
        return self.read(table).count()

    def matching(self, pattern: str) -> list[str]:
        """Return the table names matching a case-insensitive glob pattern such as ``ads_*``."""
        return [
            name for name in self.names() if fnmatchcase(name.lower(), pattern.lower())
        ]

    def scan(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        condition: str | Column | None = None,
        dt: str | None = None,
    ) -> DataFrame:
        """Read a table with an optional column projection, SQL filter and snapshot date.

        Spark pushes the projection and filters down to the files or database.
        """
        filters = [col("dt") == dt] if dt else []
        if isinstance(condition, Column):
            filters.append(condition)
        elif condition and condition.strip():
            filters.append(expr(condition))
        df = (
            self._filtered(table, reduce(and_, filters))
            if filters
            else self.read(table)
        )
        return df.select([named(name) for name in columns]) if columns else df

    def _filtered(self, table: str, condition: Column) -> DataFrame:
        return self.read(table).filter(condition)


class TableStore(TableSource):
    """A writable collection of tables. Input rows must already have the target table's columns.

    Existing data is removed only after the new data is fully written.
    """

    before_publish: Callable[[], object] | None

    @abstractmethod
    def recreate(self, table: str, rows: DataFrame) -> None:
        """Create or replace the table from ``rows``, discarding any existing data and schema."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table."""

    @abstractmethod
    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Replace all rows and keep the table's definition."""

    @abstractmethod
    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        """Add columns to the table; they are null for existing rows."""

    def tuned(
        self, batch_size: int | None = None, text_length: int | None = None
    ) -> Self:
        """Return a store with the given insert batch size and text length, where supported."""
        return self

    def guarded(self, before_publish: Callable[[], object]) -> Self:
        """Return a copy with a hook that runs between write and publish and may raise to abort."""
        return replace(self, before_publish=before_publish)

    def _may_publish(self) -> None:
        if self.before_publish:
            self.before_publish()

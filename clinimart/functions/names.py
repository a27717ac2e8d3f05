"""Helpers for quoting and referencing column and table names with special characters."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value

"""Resolve an address string to a table source."""

from pyspark.sql import SparkSession

from clinimart.sources.folder import ParquetFolder
from clinimart.sources.relational import RelationalDatabase
from clinimart.sources.store import TableSource
from clinimart.sources.warehouse import Warehouse

# Session settings under this prefix become JDBC options, which keeps passwords out of addresses.
JDBC_SETTING_PREFIX = "spark.clinimart.jdbc."
# Append a table name to this prefix to set its partition column for parallel JDBC reads.
SPLIT_SETTING_PREFIX = "spark.clinimart.splitBy."


def open_source(spark: SparkSession, address: str) -> TableSource:
    """Open a source by JDBC URL (with optional ``#schema``), folder path or catalog database."""

    def get_settings(prefix: str) -> dict[str, str]:
        items = spark.conf.getAll.items()
        return {
            key.removeprefix(prefix): value
            for key, value in items
            if key.startswith(prefix)
        }

    if address.startswith("jdbc:"):
        url, _, schema = address.partition("#")
        options = get_settings(JDBC_SETTING_PREFIX)
        split_by = get_settings(SPLIT_SETTING_PREFIX)
        return RelationalDatabase(
            spark, url, schema or None, options, split_by=split_by
        )
    return (
        ParquetFolder(spark, address) if "/" in address else Warehouse(spark, address)
    )

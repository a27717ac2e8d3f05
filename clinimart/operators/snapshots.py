"""Select a daily snapshot from a table whose ``dt`` column is a yyyyMMdd string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_latest_dt(df: DataFrame) -> str | None:
    return df.agg(F.max("dt")).first()[0]


def select_snapshot(df: DataFrame, dt: str | None = None) -> DataFrame:
    """Return the snapshot for ``dt``, or the latest snapshot if ``dt`` is blank.

    A table without snapshots is returned unchanged. The latest date is resolved first so the
    filter is a literal, which enables partition pruning and pushdown to relational sources.
    """
    if "dt" not in df.columns:
        return df
    dt = (dt or "").strip() or get_latest_dt(df)
    return df if dt is None else df.filter(col("dt") == dt)

"""Paginate sorted results. Sort orders end in a unique key, so pages never overlap or skip rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, lit

from clinimart.arguments import validate_range
from clinimart.functions.names import ColumnLike
from clinimart.operators.columns import apply_equality_filters
from clinimart.operators.ranking import top_n, top_n_per_key

MAX_PAGE_SIZE = 100
PAGING_COLUMNS = ("total", "total_pages", "has_next", "has_previous")


@dataclass(frozen=True)
class Page:
    number: int = 1
    size: int = 10

    def __post_init__(self) -> None:
        validate_range("page", self.number, 1)
        validate_range("page size", self.size, 1, MAX_PAGE_SIZE)

    @property
    def skip(self) -> int:
        return (self.number - 1) * self.size


FIRST_PAGE = Page()


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    page: Page,
    rank_column: str = "ranking",
) -> DataFrame:
    """Return one page with ranks, ``total``, ``total_pages``, ``has_next`` and ``has_previous``."""
    total = df.agg(count("*")).scalar()
    page_df = top_n(df, order_by, page.size, rank_column, page.skip)
    return _with_paging_metadata(page_df.withColumn("total", total), page)


def paginate_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    page: Page,
    rank_column: str = "ranking",
) -> DataFrame:
    """Return the requested page for each non-null key, as in :func:`paginate`."""
    keyed_df = df.filter(col(key).isNotNull())
    totals = keyed_df.groupBy(key).agg(count("*").alias("total"))
    page_df = top_n_per_key(
        keyed_df, [key], order_by, page.size, rank_column, page.skip
    )
    return _with_paging_metadata(page_df.join(totals, key, "left"), page)


def _with_paging_metadata(page_df: DataFrame, page: Page) -> DataFrame:
    total_pages = ceil(col("total") / page.size)
    return page_df.withColumns(
        {
            "total_pages": total_pages,
            "has_next": total_pages > page.number,
            "has_previous": lit(page.number > 1),
        }
    )


def list_latest_records(
    df: DataFrame,
    id_column: str,
    time_column: str = "created_at",
    per: Sequence[str] = (),
    equals: Mapping[str, object] | None = None,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """List log records newest first, overall or ``per`` entity. Null timestamps sort last."""
    filtered = apply_equality_filters(df, equals)
    order_by = [desc(time_column), desc(id_column)]
    if per:
        return top_n_per_key(filtered, per, order_by, limit, "list_position", skip)
    recent = _filter_since_nth_latest(filtered, time_column, skip + limit)
    return top_n(recent, order_by, limit, "list_position", skip)


def _filter_since_nth_latest(df: DataFrame, time_column: str, n: int) -> DataFrame:
    """Filter to the rows that could be among the latest ``n``.

    The cutoff is computed from the timestamp column alone. Applying it as a literal predicate
    lets the scan skip nearly all of a log's files before their wide text columns are read.
    """
    timestamp = col(time_column)
    latest_times = (
        df.select(timestamp)
        .orderBy(timestamp.desc())
        .limit(validate_range("limit", n, 1))
    )
    non_null_count, cutoff = latest_times.agg(
        count(timestamp), F.min(timestamp).cast("string")
    ).first()
    return (
        df.filter(timestamp >= lit(cutoff).cast(latest_times.schema[0].dataType))
        if non_null_count == n
        else df
    )

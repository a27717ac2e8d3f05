"""Rank rows without shuffling an entire table or key into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from clinimart.arguments import validate_range
from clinimart.functions.measures import zero_if_null
from clinimart.functions.names import ColumnLike
from clinimart.session import checkpointed

BLOCK_COLUMN = "_block"
ONE_TASK_ROWS = 50_000


def top_n(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_column: str = "ranking",
    skip: int = 0,
) -> DataFrame:
    """Return up to ``limit`` sorted rows after the first ``skip``, each with its overall rank.

    Each task keeps only its local top rows, and the window processes at most ``limit`` rows.
    """
    validate_range("limit", limit, 1)
    validate_range("skip", skip, 0)
    top_rows = df.orderBy(*order_by).offset(skip).limit(limit)
    return top_rows.withColumn(
        rank_column, row_number().over(Window.orderBy(*order_by)).cast("long") + skip
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_column: str = "ranking",
    skip: int = 0,
) -> DataFrame:
    """Return the top rows for each key, as in :func:`top_n`.

    Spark applies a window group limit before the shuffle, but only up to a configured threshold.
    Larger limits are applied per input partition here, so hot keys still stay distributed.
    """
    max_rank = validate_range("skip", skip, 0) + validate_range("limit", limit, 1)

    def limit_per_group(candidates: DataFrame, *group_by: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return candidates.withColumn("_place", rank).filter(col("_place") <= max_rank)

    if max_rank >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn(BLOCK_COLUMN, spark_partition_id()), *keys, BLOCK_COLUMN
        ).drop(BLOCK_COLUMN)
    return (
        limit_per_group(df, *keys)
        .filter(col("_place") > skip)
        .withColumn(rank_column, col("_place").cast("long"))
        .drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Nulls count as oldest."""
    return top_n_per_key(
        df, keys, [desc(name) for name in order_by], 1, "_latest"
    ).drop("_latest")


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[ColumnLike], blocks: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` into numbered blocks of similar size, one per partition.

    Range boundaries come from a sample, so the result is checkpointed to keep blocks stable
    across later passes and task retries. Spark chooses the number of partitions unless ``blocks``
    is given.
    """
    partition_args = [blocks] if blocks else []
    sorted_df = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
        *order_by
    )
    return checkpointed(sorted_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    rank_column: str = "ranking",
    partition_by: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add a 1-based row number, globally or within ``partition_by`` groups of any size.

    Without ``partition_by`` or ``blocks``, the table is counted and numbered directly if small.
    Otherwise rows are numbered within sorted blocks. Only a block's first group can start in an
    earlier block, so at most one offset per block needs to be broadcast.
    """
    if not partition_by and not blocks:
        df = checkpointed(df)
        if (row_count := df.count()) <= ONE_TASK_ROWS:
            return top_n(df, order_by, max(row_count, 1), rank_column)
    group_key = struct(*partition_by) if partition_by else lit(0)
    sorted_df = sort_into_blocks(df, [*partition_by, *order_by], blocks).withColumn(
        "_group", group_key
    )
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(BLOCK_COLUMN, "_group")
        .count()
        .select(
            BLOCK_COLUMN,
            "_group",
            F.sum("count").over(preceding_blocks).alias("_offset"),
        )
        .filter(col("_offset").isNotNull())
    )
    local_rank = row_number().over(
        Window.partitionBy(BLOCK_COLUMN, *partition_by).orderBy(*order_by)
    )
    return (
        sorted_df.join(broadcast(offsets), [BLOCK_COLUMN, "_group"], "left")
        .withColumn(rank_column, local_rank + zero_if_null("_offset"))
        .drop(BLOCK_COLUMN, "_group", "_offset")
    )

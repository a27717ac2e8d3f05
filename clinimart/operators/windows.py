"""Window functions over each key's time-ordered events, sub-partitioned to distribute hot keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from clinimart.functions.dates import time_bucket
from clinimart.operators.ranking import BLOCK_COLUMN


def count_in_sliding_window(
    events: DataFrame, key: str, time_column: str, window: timedelta, count_column: str
) -> DataFrame:
    """Count the events in (t - window, t] for each distinct key and timestamp t.

    Events are first counted per timestamp. Each count is added to a running sum at its timestamp
    and subtracted one window later, so the cost is linear however many events a window holds.
    The sum resets in each time bucket; counts that cross a boundary are carried into the next.
    """
    bucket_size = timedelta(seconds=10 * (window // timedelta(seconds=1) + 1))
    timestamp_counts = (
        events.groupBy(key, time_column)
        .agg(F.count("*").alias("size"), (col(time_column) + lit(window)).alias("end"))
        .withColumns(
            {
                "first": time_bucket(time_column, bucket_size),
                "last": time_bucket("end", bucket_size),
            }
        )
    )
    start, end, count, start_bucket, end_bucket = map(
        col, (time_column, "end", "size", "first", "last")
    )

    def make_delta(
        bucket: Column, timestamp: Column, delta: Column, emit: bool = False
    ) -> Column:
        return struct(
            bucket.alias("slice"),
            timestamp.alias(time_column),
            delta.alias("change"),
            lit(emit).alias("wanted"),
        )

    increment = make_delta(start_bucket, start, count, emit=True)
    decrement = make_delta(end_bucket, end, -count)
    deltas = when(start_bucket == end_bucket, array(increment, decrement)).otherwise(
        array(increment, make_delta(end_bucket, start, count), decrement)
    )
    running_sum = F.sum("change").over(
        Window.partitionBy(key, "slice").orderBy(time_column)
    )
    return (
        timestamp_counts.select(key, inline(deltas))
        .withColumn(count_column, running_sum)
        .filter("wanted")
        .select(key, time_column, count_column)
    )


def with_lag_or_lead(
    sorted_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    following: bool = False,
) -> DataFrame:
    """Add ``value`` from the key's previous row, or from its next row if ``following`` is set.

    Expects the output of :func:`~clinimart.operators.ranking.sort_into_blocks`, sorted by ``key``
    and ``order_by``. Adjacent rows are found within each block first, so only a key's first and
    last row in each block go through a window over the whole key.
    """
    sort_order = [desc(name) if following else asc(name) for name in order_by]
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(*sort_order)
    lagged = sorted_df.withColumns(
        {
            "_first": row_number().over(block_window) == 1,
            "_last": lead(lit(1)).over(block_window).isNull(),
            output_column: lag(value).over(block_window),
        }
    )
    interior_block_id = when(~col("_first") & ~col("_last"), col(BLOCK_COLUMN))
    cross_block_lag = lag(value).over(
        Window.partitionBy(key, interior_block_id).orderBy(*sort_order)
    )
    result = lagged.withColumn(
        output_column,
        when(col("_first"), cross_block_lag).otherwise(col(output_column)),
    )
    return result.drop("_first", "_last")

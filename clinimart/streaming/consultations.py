"""Streaming jobs for the consultation feed, which has at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from clinimart.functions.dates import parse_strict_date
from clinimart.functions.measures import zero_if_null
from clinimart.sources.ledger import BATCH_COLUMN, Ledger
from clinimart.sources.warehouse import Warehouse
from clinimart.streaming.batches import start_micro_batches

CONSULTATIONS_TABLE = "streamed_consultations"
COUNTED_CONSULTATIONS_TABLE = "counted_consultations"
DAILY_TOTALS_TABLE = "live_daily_totals"
DASHBOARD_DAYS = 24


def collect_once(
    stream: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    table: str = CONSULTATIONS_TABLE,
    key: str = "consultation_id",
) -> StreamingQuery:
    """Append records to a table, deduplicating by ``key`` no matter how late duplicates arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        Ledger(warehouse, table, key).write_unseen(batch_id, batch)

    return start_micro_batches(stream, warehouse, table, write_batch, interval)


def read_collected_records(
    warehouse: Warehouse, table: str = CONSULTATIONS_TABLE, key: str = "consultation_id"
) -> DataFrame:
    """Return the records written so far by :func:`collect_once`."""
    return Ledger(warehouse, table, key).read().drop(BATCH_COLUMN)


def keep_daily_totals(
    stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated consultation counts by event date, including late arrivals."""
    consultation_date = parse_strict_date("consultation_time").alias(
        "consultation_date"
    )
    consultations_df = stream.select("consultation_id", consultation_date).dropna()
    return start_micro_batches(
        consultations_df,
        warehouse,
        DAILY_TOTALS_TABLE,
        partial(count_batch, warehouse),
        interval,
    )


def count_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch's new consultations into the daily totals.

    Each date records the last batch ID applied to it, which makes retries idempotent.
    """
    new_df = Ledger(
        warehouse, COUNTED_CONSULTATIONS_TABLE, "consultation_id"
    ).write_unseen(batch_id, batch)
    new_counts_df = new_df.groupBy("consultation_date").agg(count("*").alias("added"))
    current_batch_id = lit(batch_id).cast("long")
    if not warehouse.exists(DAILY_TOTALS_TABLE):
        initial_df = new_counts_df.withColumnRenamed(
            "added", "consultation_count"
        ).withColumn(BATCH_COLUMN, current_batch_id)
        warehouse.swap(DAILY_TOTALS_TABLE, initial_df)
        return
    increment = when(~col(BATCH_COLUMN).eqNullSafe(current_batch_id), col("added"))
    merged_df = (
        warehouse.read(DAILY_TOTALS_TABLE)
        .join(new_counts_df, "consultation_date", "full")
        .select(
            "consultation_date",
            (zero_if_null("consultation_count") + zero_if_null(increment)).alias(
                "consultation_count"
            ),
            when(increment.isNotNull(), current_batch_id)
            .otherwise(col(BATCH_COLUMN))
            .alias(BATCH_COLUMN),
        )
    )
    warehouse.swap(DAILY_TOTALS_TABLE, merged_df)


def daily_totals(
    warehouse: Warehouse, dashboard_days: int = DASHBOARD_DAYS
) -> DataFrame:
    """Return daily totals, flagging the latest ``dashboard_days`` dates as ``on_dashboard``."""
    totals_df = warehouse.read(DAILY_TOTALS_TABLE).drop(BATCH_COLUMN)
    consultation_date = col("consultation_date")
    cutoff_date = (
        totals_df.orderBy(consultation_date.desc())
        .limit(dashboard_days)
        .agg(F.min(consultation_date))
        .scalar()
    )
    return totals_df.withColumn("on_dashboard", consultation_date >= cutoff_date)

"""Incremental refresh of the daily trend, without rescanning historical consultations.

Duplicates of a consultation share a load date ``dt``, so each load can be aggregated independently.
Each mart row stores its per-load partial aggregates, at most one entry per calendar day. A replayed
load overwrites its own entry, so loads can be rerun, gain rows or arrive out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from clinimart.marts.snapshot import aggregate_feed_volume
from clinimart.marts.trends import TREND_KEYS
from clinimart.operators.totals import stack
from clinimart.sources.warehouse import Warehouse

CURRENT_TREND = "ads_current_consultation_trend"


def merge_load(warehouse: Warehouse, consultations: DataFrame, dt: str) -> None:
    """Merge the consultations loaded on day ``dt`` into the stored trend."""
    merge_loads(warehouse, consultations.filter(col("dt") == dt))


def merge_loads(warehouse: Warehouse, loads: DataFrame) -> None:
    """Upsert any number of complete loads into the stored trend, leaving other rows unchanged."""
    partial_agg = struct(
        "dt", "consultation_count", "interaction_sum", "interaction_count"
    )
    volume_df = (
        aggregate_feed_volume(loads, *TREND_KEYS, "dt")
        .dropna(subset="consultation_date")
        .fillna(0)
    )
    partial_dfs = [
        volume_df.select(
            *TREND_KEYS, partial_agg.alias("share"), lit(True).alias("is_new")
        )
    ]
    if warehouse.exists(CURRENT_TREND):
        stored_df = warehouse.read(CURRENT_TREND).withColumn("is_new", lit(False))
        partial_dfs.append(
            stored_df.select(*TREND_KEYS, explode("loads").alias("share"), "is_new")
        )
    unchanged_loads = F.filter(
        "old", lambda entry: ~array_contains("new.dt", entry["dt"])
    )
    merged_df = (
        stack(partial_dfs)
        .groupBy(*TREND_KEYS)
        .agg(
            collect_list(when(col("is_new"), col("share"))).alias("new"),
            collect_list(when(~col("is_new"), col("share"))).alias("old"),
        )
        .withColumn("loads", concat(unchanged_loads, "new"))
    )
    mart_df = merged_df.select(
        *TREND_KEYS,
        _sum_across_loads("consultation_count").alias("consultation_count"),
        try_divide(
            _sum_across_loads("interaction_sum"), _sum_across_loads("interaction_count")
        ).alias("avg_interactions"),
        array_max("loads.dt").alias("last_dt"),
        sort_array("loads").alias("loads"),
    )
    warehouse.swap(CURRENT_TREND, mart_df)


def read_current_trend(warehouse: Warehouse) -> DataFrame:
    """Read the stored trend without its per-load partial aggregates."""
    return warehouse.read(CURRENT_TREND).drop("loads")


def _sum_across_loads(measure: str) -> Column:
    return aggregate(f"loads.{measure}", lit(0).cast("long"), lambda acc, x: acc + x)

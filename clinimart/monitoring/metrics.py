"""Reports on database and cluster metric samples."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from clinimart.functions.dates import within_last
from clinimart.functions.measures import finite_or_zero, zero_if_null
from clinimart.operators.columns import apply_equality_filters
from clinimart.operators.paging import list_latest_records

ENTITY_KEYS = ("entity_kind", "entity_id")
METRIC_COLUMNS = ("memory_percent", "cpu_usage", "hdfs_percent")


def resource_usage(
    samples: DataFrame, now: datetime, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count entities with recent samples and average their usage; missing values count as 0.

    Memory usage comes from the clusters, falling back to the databases if clusters report none.
    """
    entity_totals = (
        samples.filter(within_last("created_at", span, now))
        .filter(col("entity_kind").isin("database", "cluster"))
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.count("*").alias("samples"),
            *[F.sum(finite_or_zero(name)).alias(name) for name in METRIC_COLUMNS],
        )
    )
    is_database, is_cluster = (
        col("entity_kind") == kind for kind in ("database", "cluster")
    )

    def avg_if(condition: Column, metric: str) -> Column:
        total, count = (
            F.sum(when(condition, col(name))) for name in (metric, "samples")
        )
        return zero_if_null(total / count)

    def round_for_display(value: Column) -> Column:
        # Round to 8 places first so floating-point error can't misround a halfway value.
        return F.round(F.round(value, 8), 1)

    cluster_memory = avg_if(is_cluster, "memory_percent")
    memory = when(cluster_memory > 0, cluster_memory).otherwise(
        avg_if(is_database, "memory_percent")
    )
    return entity_totals.agg(
        count_if(is_database).alias("db_count"),
        count_if(is_cluster).alias("cluster_count"),
        zero_if_null(F.sum("samples")).alias("total_metrics"),
        round_for_display(avg_if(is_cluster, "cpu_usage")).alias("cpu_usage"),
        round_for_display(memory).alias("memory_usage"),
        round_for_display(avg_if(is_cluster, "hdfs_percent")).alias("disk_usage"),
    )


def metric_history(
    samples: DataFrame,
    limit: int = 100,
    entity_kind: str | None = None,
    entity_id: int | None = None,
) -> DataFrame:
    """Return the latest samples for each matching entity; position 1 is the most recent."""
    filtered = apply_equality_filters(
        samples, dict(zip(ENTITY_KEYS, [entity_kind, entity_id]))
    )
    return list_latest_records(
        filtered, "sample_id", "sampled_at", per=ENTITY_KEYS, limit=limit
    ).select(
        *ENTITY_KEYS,
        "list_position",
        "sample_id",
        "sampled_at",
        *METRIC_COLUMNS,
        "connection_count",
        "active_nodes",
    )

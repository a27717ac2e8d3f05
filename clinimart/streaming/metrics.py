"""Latest monitoring metrics for each database and cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from clinimart.monitoring.metrics import ENTITY_KEYS, METRIC_COLUMNS
from clinimart.operators.ranking import latest_per_key
from clinimart.sources.warehouse import Warehouse
from clinimart.streaming.batches import start_micro_batches, state_partitions

LATEST_METRICS_TABLE = "live_metrics"


def keep_latest_metrics(
    stream: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    partitions: int = 8,
) -> StreamingQuery:
    """Maintain the latest sample and the sample count for each entity.

    Samples are partially aggregated before the shuffle, and the state store holds one row per
    entity. Size ``partitions`` by the number of entities; it is fixed when the query first starts.
    """
    latest_sample = F.max(struct("sampled_at", "sample_id", *METRIC_COLUMNS))
    latest_df = (
        stream.groupBy(*ENTITY_KEYS)
        .agg(latest_sample.alias("newest"), count("*").alias("sample_count"))
        .select(
            *ENTITY_KEYS,
            *[
                f"newest.{name}"
                for name in ("sample_id", "sampled_at", *METRIC_COLUMNS)
            ],
            "sample_count",
        )
    )

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        if warehouse.exists(LATEST_METRICS_TABLE):
            versions_df = updates_df.unionByName(warehouse.read(LATEST_METRICS_TABLE))
            updates_df = latest_per_key(versions_df, ENTITY_KEYS, ["sample_count"])
        warehouse.swap(LATEST_METRICS_TABLE, updates_df)

    with state_partitions(stream.sparkSession, partitions):
        return start_micro_batches(
            latest_df, warehouse, LATEST_METRICS_TABLE, upsert, interval, "update"
        )


def latest_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the metrics written so far by :func:`keep_latest_metrics`."""
    return warehouse.read(LATEST_METRICS_TABLE)

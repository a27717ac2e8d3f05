"""Predefined monitoring reports over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinimart.defaults import NOW
from clinimart.monitoring import datasources, metrics
from clinimart.operators.paging import list_latest_records
from clinimart.sources.folder import load_table


def resource_usage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute mean database and cluster resource usage over the last 24 hours."""
    return metrics.resource_usage(load_table(spark, data_dir, "metric_samples"), now)


def metric_history(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` samples for each database and cluster."""
    return metrics.metric_history(load_table(spark, data_dir, "metric_samples"), limit)


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each database and cluster."""
    return metric_history(spark, data_dir, limit=1).drop("list_position")


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active data sources by status and compute their mean latency."""
    return datasources.source_summary(load_table(spark, data_dir, "datasources"))


def search_sources(
    spark: SparkSession,
    data_dir: str,
    source_type: str = "MySQL",
    keyword: str = " WARD ",
    connected: bool = False,
) -> DataFrame:
    """Search active data sources by type, keyword and connection status."""
    sources = load_table(spark, data_dir, "datasources")
    return datasources.search_sources(sources, source_type, keyword, connected)


def source_usage_stats(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Aggregate the last seven days of operations per source, per type and overall."""
    return datasources.usage_stats(load_table(spark, data_dir, "datasource_usage"), now)


def usage_history(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` operations for each data source."""
    usage = load_table(spark, data_dir, "datasource_usage")
    latest_usage = list_latest_records(
        usage, "usage_id", per=["datasource_id"], limit=limit
    )
    return latest_usage.select(
        "datasource_id", "list_position", *usage.drop("datasource_id").columns
    )


def approx_usage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per source and operation type."""
    return datasources.latency_quantiles(
        load_table(spark, data_dir, "datasource_usage")
    )

"""Warehouse job entry points that read a table directory and write to new scratch warehouses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinimart.defaults import NIGHTLY_RUN_TIME, SNAPSHOT_DT
from clinimart.marts.snapshot import Snapshot
from clinimart.marts.tables import store_summaries
from clinimart.plans.daily_run import DailyRun
from clinimart.plans.mart_refresh import refresh_marts
from clinimart.plans.overview_job import run_overview_job
from clinimart.sources.folder import ParquetFolder, get_table_delivery
from clinimart.sources.warehouse import Warehouse


def overview_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    dt: str = SNAPSHOT_DT,
    run_time: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Build the service summaries, then write and publish the six overview indicators."""
    warehouse = Warehouse.scratch(spark)
    store_summaries(warehouse, Snapshot.load(spark, data_dir, dt))
    return run_overview_job(
        warehouse, Warehouse.scratch(spark, "serving"), dt, run_time
    )


def full_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    dt: str = SNAPSHOT_DT,
    run_time: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Rebuild the twelve report marts and return their row counts."""
    return refresh_marts(
        ParquetFolder(spark, data_dir), Warehouse.scratch(spark), dt, run_time
    )


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Run the pipeline from feed files to published hospital mart; return row counts per stage."""
    return DailyRun(
        feed=get_table_delivery(data_dir, "consultations"),
        register=ParquetFolder(spark, data_dir),
        warehouse=Warehouse.scratch(spark),
        serving=Warehouse.scratch(spark, "serving"),
        dt=dt,
    ).run()

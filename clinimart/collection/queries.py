"""Predefined collection jobs and reports over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinimart.collection import cleaning, tasks
from clinimart.collection.files import collect_files
from clinimart.collection.validation import (
    FEED_REJECT_REASONS,
    get_validation_rules,
    reconcile_load_counts,
)
from clinimart.defaults import NOW
from clinimart.operators.paging import list_latest_records
from clinimart.operators.ranking import latest_per_key
from clinimart.sources.folder import load_table, get_table_delivery
from clinimart.sources.warehouse import Warehouse


def clean_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned consultation detail table."""
    feed_df = load_table(spark, data_dir, "consultations")
    return cleaning.store_cleaned(Warehouse.scratch(spark), feed_df)


def collection_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with all validation rules and reconcile row counts for each daily load."""
    warehouse = Warehouse.scratch(spark)
    delivery = get_table_delivery(data_dir, "consultations")
    collect_files(warehouse, delivery, "consultations", rules=get_validation_rules())
    return reconcile_load_counts(warehouse, "consultations", FEED_REJECT_REASONS)


def registered_task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active, never-run and status-mismatched registered tasks per type."""
    return tasks.registered_task_summary(*_load_tasks_and_runs(spark, data_dir))


def task_list(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """List the most recently registered tasks, each with its run count and latest run."""
    return tasks.task_list(*_load_tasks_and_runs(spark, data_dir), limit=limit)


def task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task counts by status, with the success rate and mean duration."""
    return tasks.task_summary(load_table(spark, data_dir, "collection_runs"))


def daily_run_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the runs started on each of the seven days before ``now``."""
    return tasks.daily_run_counts(
        load_table(spark, data_dir, "collection_runs"), now.date()
    )


def run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with its task, data source and triggering user."""
    table_names = ("collection_runs", "datasources", "app_users")
    return tasks.run_details(
        *[load_table(spark, data_dir, name) for name in table_names]
    )


def latest_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each task, as shown on its status page."""
    runs = load_table(spark, data_dir, "collection_runs")
    return latest_per_key(runs, ["task_id"], ["created_at", "run_id"])


def recent_failed_runs(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """List the most recent failed runs with their errors."""
    runs = load_table(spark, data_dir, "collection_runs")
    return list_latest_records(runs, "run_id", equals={"status": "failed"}, limit=limit)


def _load_tasks_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name)
        for name in ("collection_tasks", "collection_runs")
    ]

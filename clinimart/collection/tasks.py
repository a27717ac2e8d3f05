"""Reports on collection tasks and their runs.

A task's latest run has the greatest ``created_at`` (nulls sort oldest), with ``run_id`` as the
tiebreaker. It is found by an aggregate rather than a window to avoid skew on tasks with many runs.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from clinimart.arguments import validate_range
from clinimart.functions.dates import in_date_range
from clinimart.functions.measures import zero_if_null, rounded_ratio, sum_columns
from clinimart.operators.joins import key_frequency_sketch, salted_join
from clinimart.operators.paging import list_latest_records
from clinimart.operators.ranking import latest_per_key
from clinimart.operators.totals import stack
from clinimart.session import checkpointed
from clinimart.sources.ledger import BATCH_COLUMN, Ledger
from clinimart.sources.warehouse import Warehouse

TASK_TOTALS = "collection_task_totals"
MERGED_RUNS = "collection_merged_runs"
RECORD_COUNTS = ("total_records", "success_records", "failed_records")
# When a run has multiple records, the state listed later takes precedence.
RUN_STATES = ("pending", "running", "paused", "cancelled", "failed", "completed")


def task_summary(runs: DataFrame) -> DataFrame:
    """Return task counts by latest run status, with the percent completed and mean duration."""
    is_completed = col("status") == "completed"
    tasks = runs.groupBy("task_id").agg(
        F.max(_run_order_key("status"))["status"].alias("status"),
        F.max(when(is_completed, _run_order_key("duration")))["duration"].alias(
            "duration"
        ),
    )
    positive_duration = when(col("duration") > 0, col("duration"))
    success_rate = rounded_ratio(count_if(is_completed) * 100, count("*"))
    return tasks.agg(
        count("*").alias("total_tasks"),
        count_if(col("status") == "running").alias("running_tasks"),
        count_if(is_completed).alias("success_tasks"),
        count_if(col("status") == "failed").alias("failed_tasks"),
        zero_if_null(success_rate).cast("double").alias("success_rate"),
        zero_if_null(rounded_ratio(F.sum(positive_duration), count(positive_duration)))
        .cast("double")
        .alias("avg_duration"),
    )


def registered_task_summary(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Count total, active, never-run and status-mismatched registered tasks per type.

    ``out_of_step`` counts tasks whose status differs from that of their latest run.
    """
    return (
        _with_run_stats(tasks, runs)
        .groupBy("task_type")
        .agg(
            count("*").alias("total_tasks"),
            count_if("is_active").alias("active_tasks"),
            count_if(col("run_count") == 0).alias("never_ran"),
            count_if(col("status") != col("last_run_status")).alias("out_of_step"),
        )
    )


def task_list(
    tasks: DataFrame,
    runs: DataFrame,
    status: str | None = None,
    task_type: str | None = None,
    datasource_id: int | None = None,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return a page of matching tasks, newest first, aggregating runs for that page only."""
    filters = {"status": status, "task_type": task_type, "datasource_id": datasource_id}
    page_df = checkpointed(
        list_latest_records(tasks, "task_id", equals=filters, skip=skip, limit=limit)
    )
    with_stats_df = _with_run_stats(page_df, runs.join(page_df, "task_id", "left_semi"))
    return with_stats_df.select(
        *with_stats_df.drop("list_position").columns, "list_position"
    )


def daily_run_counts(runs: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Count runs started on each of the ``days`` before ``today``, including days with no runs."""
    start_date = today - timedelta(validate_range("days", days, 1))
    end_date = today - timedelta(1)
    calendar_df = runs.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("run_date")
    )
    run_starts_df = runs.filter(
        in_date_range("start_time", start_date, end_date)
    ).select(to_date("start_time").alias("run_date"), "start_time")
    return (
        stack([calendar_df, run_starts_df])
        .groupBy("run_date")
        .agg(
            date_format("run_date", "MM-dd").alias("day_label"),
            count("start_time").alias("run_count"),
        )
    )


def run_details(runs: DataFrame, datasources: DataFrame, users: DataFrame) -> DataFrame:
    """Join runs to their data source and triggering user, and flag each task's latest run."""
    latest_runs_df = runs.groupBy("task_id").agg(
        F.max(_run_order_key())["run_id"].alias("run_id")
    )
    sources_df = datasources.select("datasource_id", "source_name", "source_type")
    usernames_df = users.select(
        col("user_id").alias("triggered_by"), col("username").alias("triggered_by_name")
    )
    with_source_df = salted_join(runs, sources_df, "datasource_id", "run_id", "left")
    [triggered_by_sketch] = runs.agg(
        key_frequency_sketch(runs.sparkSession, "triggered_by")
    ).first()
    return (
        salted_join(
            with_source_df,
            usernames_df,
            "triggered_by",
            "run_id",
            "left",
            counts=triggered_by_sketch,
        )
        .join(
            latest_runs_df.select("run_id", lit(True).alias("newest")), "run_id", "left"
        )
        .select(
            "run_id",
            "task_id",
            "task_name",
            "status",
            "start_time",
            "duration",
            "total_records",
            "source_name",
            "source_type",
            "triggered_by_name",
            col("newest").isNotNull().alias("is_latest"),
        )
    )


def merge_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Merge runs into the stored per-task totals idempotently, counting each run once.

    A run redelivered in a later state updates its task, and its record counts are added when it
    first completes. Changes are first written to a ledger under the last committed batch ID plus
    one. Swapping the totals table commits that batch, so the merge is safe to interrupt.
    """
    existing_totals = (
        [warehouse.read(TASK_TOTALS)] if warehouse.exists(TASK_TOTALS) else []
    )
    batch_id = (
        existing_totals[0].agg(zero_if_null(F.max(BATCH_COLUMN))).first()[0]
        if existing_totals
        else 0
    ) + 1
    ledger = Ledger(warehouse, MERGED_RUNS, "run_id")
    updated_runs_df = ledger.write(
        batch_id, _get_updated_runs(runs, ledger.known(batch_id, runs))
    )
    is_completed = col("status") == "completed"
    increments_df = updated_runs_df.select(
        "task_id",
        _run_order_key("stage", "task_name", "status").alias("newest_run"),
        col("start_time").alias("last_run_at"),
        BATCH_COLUMN,
        col("is_new").cast("int").alias("run_count"),
        *[
            zero_if_null(when(is_completed, col(name))).alias(name)
            for name in RECORD_COUNTS
        ],
    )
    max_aggs = [
        F.max(name).alias(name) for name in ("newest_run", "last_run_at", BATCH_COLUMN)
    ]
    grouped_by_task = stack([*existing_totals, increments_df]).groupBy("task_id")
    warehouse.swap(
        TASK_TOTALS,
        grouped_by_task.agg(*max_aggs, *sum_columns("run_count", *RECORD_COUNTS)),
    )


def task_totals(warehouse: Warehouse) -> DataFrame:
    """Return each task's latest run, run count and record totals from completed runs."""
    return warehouse.read(TASK_TOTALS).select(
        "task_id",
        "newest_run.task_name",
        "newest_run.status",
        col("newest_run.run_id").alias("last_run_id"),
        "last_run_at",
        "run_count",
        *RECORD_COUNTS,
    )


def _with_run_stats(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    latest_run = F.max(_run_order_key("status"))
    run_stats_df = runs.groupBy("task_id").agg(
        count("*").alias("run_count"),
        latest_run["run_id"].alias("last_run_id"),
        latest_run["status"].alias("last_run_status"),
    )
    return tasks.join(run_stats_df, "task_id", "left").fillna({"run_count": 0})


def _get_updated_runs(runs: DataFrame, merged_runs: DataFrame | None) -> DataFrame:
    """Return the latest state of each run that is new or has advanced since it was last merged."""
    stage = zero_if_null(array_position(lit(list(RUN_STATES)), col("status"))).alias(
        "stage"
    )
    ledger_columns = (
        "run_id",
        "task_id",
        "task_name",
        "status",
        "start_time",
        "created_at",
        *RECORD_COUNTS,
    )
    latest_df = latest_per_key(
        runs.select(*ledger_columns, stage), ["run_id"], ["stage"]
    )
    if merged_runs is None:
        return latest_df.withColumn("is_new", lit(True))
    merged_stages_df = merged_runs.groupBy("run_id").agg(
        F.max("stage").alias("merged_stage")
    )
    return (
        latest_df.join(merged_stages_df, "run_id", "left")
        .withColumn("is_new", col("merged_stage").isNull())
        .filter(col("is_new") | (col("stage") > col("merged_stage")))
        .drop("merged_stage")
    )


def _run_order_key(*extra_columns: str) -> Column:
    return struct("created_at", "run_id", *extra_columns)

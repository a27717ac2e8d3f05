"""Commands for file, incremental and streaming ingestion into the warehouse."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli.common import (
    Commands,
    add_command,
    add_delivery_options,
    build_delivery,
    emit_result,
    name_and_value,
    open_warehouse,
)
from clinimart.collection import stored_tasks, tasks
from clinimart.collection.files import collect_files
from clinimart.collection.incremental import collect_increment
from clinimart.collection.run_log import Run, read_run_log
from clinimart.collection.validation import (
    FEED_REJECT_REASONS,
    LoadCounts,
    get_validation_rules,
)
from clinimart.sources.addresses import open_source
from clinimart.sources.attempts import LOG_LEVELS
from clinimart.streaming import consultations, lockouts, metrics, rate_limits

# Stream name -> (start function, table that defines the input schema).
STREAMS = {
    "consultations": (consultations.collect_once, "consultations"),
    "daily-totals": (consultations.keep_daily_totals, "consultations"),
    "latest-metrics": (metrics.keep_latest_metrics, "metric_samples"),
    "rate-violations": (rate_limits.flag_violations, "audit_logs"),
    "lockouts": (lockouts.detect_lockouts, "audit_logs"),
}


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, collect, "--warehouse", "--table")
    add_delivery_options(parser)
    parser.add_argument(
        "--schema", help="DDL text or a known table; default: that of --table"
    )
    parser.add_argument("--where", help="a SQL condition for the rows to load")
    parser.add_argument(
        "--reject",
        nargs="+",
        choices=FEED_REJECT_REASONS,
        help="rules for consultations",
    )

    add_command(commands, collect_new, "--source", "--table", "--field", "--warehouse")
    add_command(commands, collection_log, "--warehouse", "--table")

    parser = add_command(
        commands, define_task, "--name", "--warehouse", "--source", "--table", "--field"
    )
    parser.add_argument("--target-table", help="default: the source table's name")
    parser.add_argument("--where", help="a SQL condition for the rows to collect")
    parser.add_argument(
        "--types", nargs="+", type=name_and_value, default=[], help="COLUMN=TYPE"
    )

    add_command(commands, run_tasks, "--warehouse").add_argument(
        "names", nargs="*", help="or all"
    )
    add_command(commands, task_runs, "--warehouse")
    add_command(commands, release_task, "--name", "--warehouse")

    parser = add_command(commands, task_log, "--name", "--warehouse")
    parser.add_argument("--run-number", type=int)
    parser.add_argument("--level", choices=LOG_LEVELS)

    parser = add_command(commands, merge_runs, "--source", "--warehouse")
    parser.add_argument("--where", help="a SQL condition for the runs to merge")

    parser = add_command(commands, stream, "--warehouse")
    parser.add_argument("name", choices=STREAMS)
    add_delivery_options(parser)
    parser.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int)


def collect(spark: SparkSession, args: Namespace) -> LoadCounts:
    """Load delivered files into a table, quarantining invalid rows."""
    delivery = build_delivery(args, args.schema or args.table)
    rules = get_validation_rules(args.reject) if args.reject else None
    warehouse = open_warehouse(spark, args.warehouse)
    return collect_files(warehouse, delivery, args.table, args.where, rules)


def collect_new(spark: SparkSession, args: Namespace) -> Run:
    """Append the rows of a source table that are above the stored high-water mark."""
    scan_source = partial(open_source(spark, args.source).scan, args.table, None)
    return collect_increment(
        open_warehouse(spark, args.warehouse), scan_source, args.field, args.table
    )


def define_task(spark: SparkSession, args: Namespace) -> None:
    """Create or update an incremental collection task for a source table."""
    target_table = args.target_table or args.table
    task = stored_tasks.CollectionTask(
        args.name,
        args.source,
        args.table,
        args.field,
        target_table,
        args.where,
        dict(args.types),
    )
    stored_tasks.define_task(open_warehouse(spark, args.warehouse), task)


def run_tasks(spark: SparkSession, args: Namespace) -> None:
    """Run stored collection tasks, failing at the end if any did not complete."""
    statuses = stored_tasks.run_tasks(open_warehouse(spark, args.warehouse), args.names)
    emit_result(statuses, args)
    if set(statuses.values()) - {"completed"}:
        raise RuntimeError("not every task completed")


def task_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List runs of stored collection tasks with their row counts, high-water marks and totals."""
    return _open_task_run_log(spark, args).runs().orderBy("task_name", "run_number")


def task_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the log entries for a stored collection task."""
    return _open_task_run_log(spark, args).entries(
        args.name, args.run_number, args.level
    )


def release_task(spark: SparkSession, args: Namespace) -> dict:
    """Release a stored collection task left in the running state by a crashed process."""
    return {
        "task_name": args.name,
        "released": _open_task_run_log(spark, args).cancel(args.name, True),
    }


def merge_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the source's collection runs into the warehouse's per-task totals."""
    runs_df = open_source(spark, args.source).scan(
        "collection_runs", condition=args.where
    )
    warehouse = open_warehouse(spark, args.warehouse)
    tasks.merge_runs(warehouse, runs_df)
    return tasks.task_totals(warehouse)


def collection_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the collection runs for a table."""
    return read_run_log(open_warehouse(spark, args.warehouse), args.table).orderBy(
        "created_at"
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a file stream, resuming from the last checkpoint."""
    start_query, table = STREAMS[args.name]
    stream_df = build_delivery(args, table).stream(spark, args.files_per_batch)
    start_query(
        stream_df, open_warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _open_task_run_log(spark: SparkSession, args: Namespace) -> stored_tasks.TaskRunLog:
    return stored_tasks.TaskRunLog(open_warehouse(spark, args.warehouse))

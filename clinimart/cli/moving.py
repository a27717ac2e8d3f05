"""Commands that export and sync tables."""

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli.common import (
    Commands,
    add_command,
    emit_result,
    open_for_sql,
    open_target,
    open_warehouse,
    page_of,
)
from clinimart.collection.validation import LoadCounts
from clinimart.operators.columns import map_columns
from clinimart.sources.addresses import open_source
from clinimart.sources.attempts import LOG_LEVELS
from clinimart.sources.store import DEFAULT_BATCH_SIZE
from clinimart.sync import exporting, importing, tasks
from clinimart.sync.task_log import TaskLog


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, export, "--database", "--target")
    parser.add_argument("--tables", nargs="+", help="default: all")
    parser.add_argument("--prefix", default=exporting.SERVING_PREFIX)
    parser.add_argument("--dt", help="default: every snapshot")

    parser = add_command(commands, export_text, "--database", "--target")
    parser.add_argument("--table", help="default: all")
    parser.add_argument("--dt", help="default: every snapshot")
    parser.add_argument(
        "--truncate", action="store_true", help="empty the target first"
    )

    parser = add_command(commands, export_clipped, "--database", "--table", "--target")
    parser.add_argument("--width", type=int, default=exporting.TEXT_COLUMN_WIDTH)

    parser = add_command(commands, export_sql, "--database", "--table", "--target")
    parser.add_argument("statement")
    parser.add_argument(
        "--if-exists", choices=exporting.IF_EXISTS_MODES, default="replace"
    )

    parser = add_command(
        commands, sync, "--name", "--warehouse", "--source", "--table", "--target"
    )
    parser.add_argument("--target-table", help="default: the source table's name")
    parser.add_argument("--mode", choices=tasks.SYNC_MODES, default="full")
    parser.add_argument("--where", help="a SQL condition on the source's columns")
    parser.add_argument("--columns", nargs="+")
    parser.add_argument(
        "--mapping", type=json.loads, help='JSON such as {"old": "new"}'
    )
    parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    parser.add_argument("--slice-by", help="move the rows in ranges of this column")
    parser.add_argument(
        "--cuts", nargs="+", default=(), help="their borders; default: even"
    )
    parser.add_argument(
        "--warehouse-types", action="store_true", help="convert as for an import"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="show ten rows and write nothing"
    )

    parser = add_command(commands, cancel_sync, "--name", "--warehouse")
    parser.add_argument(
        "--force", action="store_true", help="its process died while publishing"
    )

    add_command(commands, sync_log, "--name", "--warehouse").add_argument(
        "--level", choices=LOG_LEVELS
    )

    parser = add_command(commands, sync_tasks, "--warehouse")
    parser.add_argument("--page", type=page_of, default="1", metavar="NUMBER[,SIZE]")

    parser = add_command(commands, import_typed, "--source", "--table", "--target")
    parser.add_argument("--target-table", help="default: the source table's name")
    parser.add_argument("--where", help="a SQL condition on the source's columns")
    parser.add_argument(
        "--mapping", type=json.loads, help='JSON such as {"old": "new"}'
    )
    parser.add_argument(
        "--strict", action="store_true", help="load nothing if a value is bad"
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Recreate serving tables from the source, failing at the end if any export failed."""
    source = open_source(spark, args.database)
    serving = open_target(spark, args.target)
    report = exporting.export_tables(source, serving, args.tables, args.prefix, args.dt)
    emit_result(report.statuses, args)
    if not report.succeeded:
        raise RuntimeError("not every table was exported")


def export_text(spark: SparkSession, args: Namespace) -> None:
    """Append source rows to serving tables, casting every value to a string."""
    source = open_source(spark, args.database)
    serving = open_target(spark, args.target)
    for table in [args.table] if args.table else source.names():
        result = exporting.export_as_text(
            source, table, serving, args.dt, args.truncate
        )
        emit_result({"table_name": table} | asdict(result), args)


def export_clipped(spark: SparkSession, args: Namespace) -> exporting.ExportResult:
    """Recreate a serving table with text columns truncated to a fixed width."""
    source = open_source(spark, args.database)
    serving = open_target(spark, args.target)
    return exporting.export_clipped(source, args.table, serving, args.width)


def export_sql(spark: SparkSession, args: Namespace) -> exporting.ExportResult:
    """Write the result of a Spark SQL statement to a serving table."""
    warehouse = open_for_sql(spark, args.database)
    serving = open_target(spark, args.target)
    return exporting.export_query(
        warehouse, args.statement, serving, args.table, args.if_exists
    )


def sync(spark: SparkSession, args: Namespace) -> DataFrame | dict:
    """Run or retry a table sync, tracking the task's state in the warehouse."""
    task = tasks.SyncTask(
        args.name,
        open_source(spark, args.source),
        args.table,
        (open_source if args.dry_run else open_target)(spark, args.target),
        args.target_table or args.table,
        mode=args.mode,
        condition=args.where,
        columns=args.columns,
        mapping=args.mapping,
        prepare=importing.in_warehouse_types if args.warehouse_types else None,
        batch_size=args.batch_size,
        slice_by=args.slice_by,
        cuts=args.cuts,
    )
    if args.dry_run:
        return task.dry_run()
    log = _open_task_log(spark, args)
    if tasks.run_sync(task, log) == "cancelled":
        raise RuntimeError(f"task {task.name} was cancelled")
    return log.record(task.key).asDict()


def cancel_sync(spark: SparkSession, args: Namespace) -> dict:
    """Cancel a running sync, unless it is already publishing its rows."""
    log = _open_task_log(spark, args)
    return {
        "task_name": args.name,
        "cancelled": log.cancel(log.find(args.name), args.force),
    }


def sync_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a sync task's start, reuse, progress, cancellation and completion events."""
    log = _open_task_log(spark, args)
    return log.entries(log.find(args.name), level=args.level)


def sync_tasks(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the sync tasks with their state, newest first."""
    return _open_task_log(spark, args).tasks(args.page)


def import_typed(spark: SparkSession, args: Namespace) -> LoadCounts:
    """Cast rows to an existing table's schema and append them, quarantining cast failures."""
    df = open_source(spark, args.source).scan(args.table, condition=args.where)
    target = open_target(spark, args.target)
    table = args.target_table or args.table
    return importing.import_typed(
        target, table, map_columns(df, args.mapping), args.strict
    )


def _open_task_log(spark: SparkSession, args: Namespace) -> TaskLog:
    return TaskLog(open_warehouse(spark, args.warehouse))

"""Reusable collection tasks whose definitions are persisted in the warehouse."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from clinimart.collection.incremental import collect_increment
from clinimart.collection.run_log import Run, next_run
from clinimart.collection.validation import RUN_NUMBER_COLUMN
from clinimart.operators.ranking import latest_per_key
from clinimart.session import run_in_parallel
from clinimart.sources.addresses import open_source
from clinimart.sources.attempts import AttemptLog, TaskRunningError
from clinimart.sources.journal import Journal
from clinimart.sources.store import TableSource
from clinimart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CollectionTask:
    """An incremental load of the rows matching ``condition``, tracked by ``incremental_field``.

    The ``source`` address is persisted, so keep passwords in the session config instead.
    The target has the source's columns, with optional DDL type overrides in ``column_types``.
    """

    name: str
    source: str
    source_table: str
    incremental_field: str
    target_table: str
    condition: str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)


class TaskRunLog(AttemptLog):
    """Run log for stored tasks. Each entry has a log level; ``attempts`` is the run number."""

    TABLE = "collection_task_log"
    DETAILS = """
        config_snapshot string, total_records bigint, success_records bigint,
        failed_records bigint, passed_over_records bigint, mark_after string,
        task_total_records bigint, target_rows bigint"""
    SUCCESS = "completed"

    def runs(self) -> DataFrame:
        """Return the latest state for each task and ``run_number``."""
        entries_df = self._journal.entries().withColumn(
            "standing", struct(*self._standing())
        )
        latest_df = latest_per_key(entries_df, ["task_name", "attempts"], ["standing"])
        return latest_df.drop("standing", "level", "message").withColumnRenamed(
            "attempts", RUN_NUMBER_COLUMN
        )


def load_stored_tasks(warehouse: Warehouse) -> dict[str, CollectionTask]:
    """Load the latest definition of each task, keyed by name."""
    latest_df = latest_per_key(
        _open_definitions_journal(warehouse).entries(), ["task_name"], ["created_at"]
    )
    tasks = (
        CollectionTask(**json.loads(row.definition)) for row in latest_df.collect()
    )
    return {task.name: task for task in tasks}


def define_task(warehouse: Warehouse, task: CollectionTask) -> None:
    """Create or update a task. A target and its watermark belong to one task and one field."""
    for existing_task in load_stored_tasks(warehouse).values():
        owner = (existing_task.name, existing_task.incremental_field)
        same_target = existing_task.target_table.lower() == task.target_table.lower()
        if same_target and owner != (task.name, task.incremental_field):
            raise ValueError(
                f"task {owner[0]} already collects {task.target_table} by {owner[1]}"
            )
    _open_definitions_journal(warehouse).write(
        task.name, {"definition": _task_to_json(task)}
    )


def run_tasks(
    warehouse: Warehouse,
    task_names: Sequence[str] | None = None,
    open_address: Callable[[str], TableSource] | None = None,
) -> dict[str, str]:
    """Run the named tasks (all by default) in parallel and return each task's status.

    The status is 'completed', 'failed' or 'refused' (already running). A failed or refused task
    doesn't stop the others.
    """
    tasks_by_name = load_stored_tasks(warehouse)
    if unknown_names := [
        name for name in task_names or () if name not in tasks_by_name
    ]:
        raise LookupError(f"there is no collection task {', '.join(unknown_names)}")
    selected_names = sorted(set(task_names or tasks_by_name))
    run_task = partial(
        _execute_task, warehouse, open_address or partial(open_source, warehouse.spark)
    )
    return dict(
        zip(
            selected_names,
            run_in_parallel(
                warehouse.spark,
                lambda name: run_task(tasks_by_name[name]),
                selected_names,
            ),
        )
    )


def _execute_task(
    warehouse: Warehouse,
    open_address: Callable[[str], TableSource],
    task: CollectionTask,
) -> str:
    log = TaskRunLog(warehouse)
    details = {"config_snapshot": _task_to_json(task)}
    try:
        run_number = log.start(task.name, **details)
    except TaskRunningError:
        return "refused"
    try:
        status, run = "completed", _collect_task_rows(
            warehouse, open_address(task.source), task
        )
    except Exception as error:
        status, run = "failed", next_run(warehouse, task.target_table)
        details["error_message"] = str(error) or repr(error)
    target_rows = (
        warehouse.count(task.target_table) if warehouse.exists(task.target_table) else 0
    )
    log.note(
        task.name,
        run_number,
        status,
        **details,
        **run.outcome(),
        target_rows=target_rows,
    )
    return status


def _collect_task_rows(
    warehouse: Warehouse, source: TableSource, task: CollectionTask
) -> Run:
    def read_source(condition: Column) -> DataFrame:
        task_filter = expr(task.condition or "true")
        return source.scan(task.source_table, condition=task_filter & condition)

    if task.column_types:
        type_overrides = {
            name: lit(None).cast(data_type)
            for name, data_type in task.column_types.items()
        }
        schema = (
            read_source(lit(False))
            .withColumns(type_overrides)
            .schema.add(RUN_NUMBER_COLUMN, "integer")
        )
        warehouse.define(task.target_table, schema, [RUN_NUMBER_COLUMN])
    return collect_increment(
        warehouse, read_source, task.incremental_field, task.target_table
    )


def _task_to_json(task: CollectionTask) -> str:
    return json.dumps(asdict(task), ensure_ascii=False)


def _open_definitions_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse, "collection_task_definitions", "definition string")

"""Persistent attempt history for tasks limited to one active attempt across all processes.

Every entry is also a log line with a level. A task's current record is its last entry when
ordered by attempt number, status precedence and timestamp.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from clinimart.operators.columns import apply_equality_filters
from clinimart.sources.journal import Journal
from clinimart.sources.warehouse import Warehouse

LOG_LEVELS = ("INFO", "WARNING", "ERROR")
LOG_LEVEL_BY_STATUS = {"cancelled": "WARNING", "failed": "ERROR"}


class TaskRunningError(RuntimeError):
    def __init__(self, task: str) -> None:
        super().__init__(f"task {task} is running; cancel it if its process has gone")


class TaskCancelledError(RuntimeError):
    def __init__(self, task: str) -> None:
        super().__init__(f"task {task} was cancelled")


@dataclass(frozen=True)
class AttemptLog:
    """Base attempt log. Subclasses define the table, extra columns (DDL) and success status."""

    TABLE: ClassVar[str]
    DETAILS: ClassVar[str]
    SUCCESS: ClassVar[str]

    warehouse: Warehouse

    def entries(
        self, task: str, attempt: int | None = None, level: str | None = None
    ) -> DataFrame:
        """Return a task's log entries in order, optionally filtered by attempt or level."""
        filtered_df = apply_equality_filters(
            self._journal.entries(task), {"attempts": attempt, "level": level}
        )
        return filtered_df.orderBy(*self._standing())

    def record(self, task: str) -> Row | None:
        return self._journal.last(task, *self._standing())

    def records(self) -> DataFrame:
        """Return each task's current record, with its first entry's timestamp as ``first_at``."""
        entries_df = self._journal.entries()
        current_record = max_by(struct(*entries_df.columns), struct(*self._standing()))
        tasks_df = entries_df.groupBy("task_name").agg(
            current_record.alias("record"), F.min("created_at").alias("first_at")
        )
        return tasks_df.select("record.*", "first_at")

    def start(self, task: str, **details: object) -> int:
        """Start a new attempt with no state from the previous one, and return its number.

        If two processes start concurrently, only one acquires the attempt.
        """
        record = self.record(task)
        attempt = _next_attempt_number(record)
        if _is_running(record) or not self._journal.claim(task, f"attempt_{attempt}"):
            raise TaskRunningError(task)
        pending_message = "task created" if record is None else "task reused"
        self._journal.write(
            task,
            _entry(attempt, "pending", message=pending_message, **details),
            _entry(attempt, "running", message="started", **details),
        )
        return attempt

    def note(self, task: str, attempt: int, status: str, **details: object) -> None:
        self._journal.write(task, _entry(attempt, status, **details))

    def commit(self, task: str, attempt: int) -> None:
        """Claim the token required to publish. ``cancel`` competes for it, so only one gets it."""
        if not self._journal.claim(task, f"outcome_{attempt}"):
            raise TaskCancelledError(task)

    def cancel(self, task: str, force: bool = False) -> bool:
        """Cancel a running task from any process and return whether the cancellation succeeded.

        An attempt that is already publishing continues. Use ``force`` if its process has died.
        """
        record = self.record(task)
        if _is_running(record):
            attempt = record.attempts
            details = record.asDict()
        elif self._journal.is_claimed(task, f"attempt_{_next_attempt_number(record)}"):
            attempt = _next_attempt_number(record)
            details = {}
        else:
            return False
        if not self._journal.claim(task, f"outcome_{attempt}") and not force:
            return False
        self._journal.write(task, details | _entry(attempt, "cancelled"))
        return True

    def is_stopped(self, task: str, attempt: int) -> bool:
        """Return whether the attempt was cancelled, even if a retry has started since."""
        record = self.record(task)
        return record.attempts != attempt or record.status == "cancelled"

    @property
    def _journal(self) -> Journal:
        log_columns_ddl = "error_message string, level string, message string"
        schema_ddl = f"attempts int, status string, {self.DETAILS}, {log_columns_ddl}"
        return Journal(self.warehouse, self.TABLE, schema_ddl)

    def _standing(self) -> list[Column]:
        """Return the sort keys. Status precedes time so progress can't override a cancellation."""
        statuses = lit(["pending", "running", "failed", "cancelled", self.SUCCESS])
        status_rank = array_position(statuses, col("status"))
        return [col("attempts"), status_rank, col("created_at")]


def _entry(attempt: int, status: str, **details: object) -> dict[str, object]:
    log_fields = {
        "level": LOG_LEVEL_BY_STATUS.get(status, "INFO"),
        "message": details.get("error_message") or status,
    }
    return {"attempts": attempt, "status": status, **log_fields, **details}


def _is_running(record: Row | None) -> bool:
    return record is not None and record.status == "running"


def _next_attempt_number(record: Row | None) -> int:
    return record.attempts + 1 if record else 1

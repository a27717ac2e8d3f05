"""Sync tasks: logged, cancellable table-to-table copies."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from clinimart.arguments import validate_range, validate_choice
from clinimart.functions.names import named
from clinimart.operators.columns import map_columns
from clinimart.operators.ranges import compute_split_points, split_by_ranges
from clinimart.operators.totals import stack
from clinimart.paths import make_unique_name
from clinimart.session import staged
from clinimart.sources.attempts import TaskCancelledError
from clinimart.sources.store import DEFAULT_BATCH_SIZE, TableSource, TableStore
from clinimart.sync.loading import load_rows
from clinimart.sync.task_log import TaskLog

SYNC_MODES = ("full", "incremental")
DRY_RUN_ROWS = 10


@dataclass(frozen=True)
class SyncTask:
    """Configuration for syncing a source table to a target table.

    A 'full' sync overwrites the target. An 'incremental' sync appends without a merge key, so its
    ``condition`` (a SQL predicate) alone determines which rows are new. ``mapping`` selects and
    renames columns, and ``prepare`` optionally transforms the result.

    A large sync can be sliced into ranges of the ``slice_by`` column, either at the ascending split
    points in ``cuts`` or into ``slice_count`` equal-width ranges. Progress is logged after each
    slice. Choose a column that supports data skipping in the source.
    """

    name: str
    source: TableSource
    source_table: str
    target: TableStore
    target_table: str
    mode: str = "full"
    condition: str | None = None
    columns: Sequence[str] | None = None
    mapping: Mapping[str, str] | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    batch_size: int = DEFAULT_BATCH_SIZE
    slice_by: str | None = None
    cuts: Sequence[object] = ()
    slice_count: int = 4

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", validate_choice("mode", self.mode, SYNC_MODES))
        validate_range("batch size", self.batch_size, 1)
        validate_range("slice count", self.slice_count, 1)
        if self.cuts and not self.slice_by:
            raise ValueError("cuts need slice_by")
        if (
            self.source == self.target
            and self.source_table.lower() == self.target_table.lower()
        ):
            raise ValueError("a table can't be synced into itself")

    @property
    def key(self) -> str:
        """Identifier of the source-target pair. Runs sharing a key are executions of one task."""
        source = self.source_table.lower()
        target = self.target_table.lower()
        pair = repr([self.source.address, source, self.target.address, target])
        return f"{source}-{target}-{sha256(pair.encode()).hexdigest()[:12]}"

    def slices(self) -> list[DataFrame]:
        """Return all rows to write, split into non-overlapping slices."""
        source_df = self.source.scan(self.source_table, condition=self.condition)
        if not self.slice_by:
            return [self._shaped(source_df)]
        split_points = self.cuts or compute_split_points(
            source_df, self.slice_by, self.slice_count
        )
        return [
            self._shaped(slice_df)
            for slice_df in split_by_ranges(source_df, self.slice_by, split_points)
        ]

    def dry_run(self) -> DataFrame:
        """Preview a few output rows without accessing the target or the log."""
        source_df = self.source.scan(self.source_table, condition=self.condition)
        return self._shaped(source_df).limit(DRY_RUN_ROWS)

    def _shaped(self, df: DataFrame) -> DataFrame:
        selected_df = (
            df.select([named(name) for name in self.columns]) if self.columns else df
        )
        mapped_df = map_columns(selected_df, self.mapping)
        return self.prepare(mapped_df) if self.prepare else mapped_df


def run_sync(
    task: SyncTask,
    log: TaskLog,
    on_progress: Callable[[int], object] | None = None,
    poll_seconds: float = 10.0,
) -> str:
    """Run or retry a task and return 'success' or 'cancelled'; failures are logged and re-raised.

    Each attempt writes its own staging files, which are committed to the target only if the attempt
    is still current when the write completes. A failure or cancellation therefore leaves the target
    unchanged, and a cancelled attempt can't interfere with its retry. Cancellation is checked
    between slices, and every ``poll_seconds`` during a write. ``on_progress`` is called with the
    percent complete after each slice.
    """
    key = task.key
    state = {
        "name": task.name,
        "source_table": task.source_table,
        "target_table": task.target_table,
        "sync_mode": task.mode,
        "progress": 0,
        "row_count": 0,
    }
    attempt = log.start(key, **state)
    is_stopped = partial(log.is_stopped, key, attempt)
    target = task.target.tuned(task.batch_size).guarded(
        partial(log.commit, key, attempt)
    )

    def stage_slices(slices: list[DataFrame]) -> Iterator[DataFrame]:
        """Stage each slice and log progress, counting the final target write as one extra step."""
        row_count = 0
        for slice_number, slice_df in enumerate(map(staged, slices), 1):
            row_count += slice_df.count()
            state_update = {
                "progress": 100 * slice_number // (len(slices) + 1),
                "row_count": row_count,
            }
            log.note(key, attempt, "running", **state | state_update)
            if on_progress:
                on_progress(state_update["progress"])
            if is_stopped():
                raise TaskCancelledError(key)
            yield slice_df

    try:
        with _cancel_jobs_on_stop(target.spark, is_stopped, poll_seconds):
            df = stack(stage_slices(task.slices()) if task.slice_by else task.slices())
            load_result = load_rows(
                target, task.target_table, df, replace=task.mode == "full"
            )
    except Exception as error:
        if isinstance(error, TaskCancelledError) or is_stopped():
            return "cancelled"
        log.note(
            key, attempt, "failed", error_message=str(error) or repr(error), **state
        )
        raise
    log.note(
        key,
        attempt,
        "success",
        **state | {"progress": 100, "row_count": load_result.written_rows},
    )
    return "success"


@contextmanager
def _cancel_jobs_on_stop(
    spark: SparkSession, is_stopped: Callable[[], bool], poll_seconds: float
) -> Iterator[None]:
    """Cancel the Spark jobs started inside the block once ``is_stopped`` returns True."""
    context = spark.sparkContext
    tag = make_unique_name("sync")
    finished = threading.Event()

    def poll_for_cancellation() -> None:
        while not finished.wait(poll_seconds):
            if is_stopped():
                context.cancelJobsWithTag(tag)

    polling_thread = threading.Thread(target=poll_for_cancellation, daemon=True)
    polling_thread.start()
    context.addJobTag(tag)
    try:
        yield
    finally:
        context.removeJobTag(tag)
        finished.set()
        polling_thread.join()

"""Persisted sync tasks, one per source-target table pair, and their execution history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from clinimart.operators.paging import FIRST_PAGE, PAGING_COLUMNS, Page, paginate
from clinimart.sources.attempts import AttemptLog


class TaskLog(AttemptLog):
    """Log of sync tasks, identified by :attr:`clinimart.sync.tasks.SyncTask.key`, not ``name``."""

    TABLE = "sync_log"
    DETAILS = """
        progress int, row_count bigint, name string, source_table string, target_table string,
        sync_mode string"""
    SUCCESS = "success"

    def find(self, name: str) -> str:
        """Return the key of the task that most recently ran with the given name or key."""
        matches_df = self._journal.entries().filter(
            lit(name).isin(col("name"), col("task_name"))
        )
        if (latest_entry := matches_df.orderBy(desc("created_at")).first()) is None:
            raise LookupError(f"there is no sync task {name}")
        return latest_entry.task_name

    def tasks(self, page: Page = FIRST_PAGE) -> DataFrame:
        """Return a page of tasks with their latest execution state, most recently created first."""
        sort_order = [desc("first_at"), "task_name"]
        return paginate(self.records(), sort_order, page, "list_position").select(
            "list_position",
            col("task_name").alias("task_key"),
            "name",
            "source_table",
            "target_table",
            "sync_mode",
            "status",
            "progress",
            col("attempts").alias("executions"),
            "row_count",
            "error_message",
            *PAGING_COLUMNS,
        )

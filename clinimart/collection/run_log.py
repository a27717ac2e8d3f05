"""Log each collection run's configuration, status, row counts and high watermark.

Runs are numbered per target table and each writes its own partition. A run is committed only when
logged as completed; until then a retry reuses the run number and overwrites that partition.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinimart.collection.validation import RUN_NUMBER_COLUMN, LoadCounts
from clinimart.sources.journal import Journal
from clinimart.sources.warehouse import Warehouse

RUN_LOG = "collection_log"
RUN_LOG_SCHEMA = """
    run_number int, status string, config_snapshot string, start_time timestamp_ntz,
    total_records bigint, success_records bigint, failed_records bigint, filtered_records bigint,
    passed_over_records bigint, task_total_records bigint, mark_before string, mark_after string,
    error_message string"""


@dataclass
class Run:
    """A run in progress; the job updates its row counts (``tally``) and watermark (``mark``).

    ``passed_over`` counts source rows skipped because their incremental field is null.
    """

    number: int
    mark: str | None
    earlier_records: int = 0
    tally: LoadCounts = field(default_factory=LoadCounts)
    passed_over: int = 0

    def outcome(self) -> dict[str, object]:
        total_records = self.tally.accepted + self.tally.rejected
        return {
            "total_records": total_records,
            "success_records": self.tally.accepted,
            "failed_records": self.tally.rejected,
            "filtered_records": self.tally.filtered,
            "passed_over_records": self.passed_over,
            "task_total_records": self.earlier_records + total_records,
            "mark_after": self.mark,
        }


def read_run_log(warehouse: Warehouse, table: str) -> DataFrame:
    """Return all completed and failed runs for a target table."""
    return _journal(warehouse).entries(table)


def next_run(warehouse: Warehouse, table: str) -> Run:
    """Create the next run, starting from the last completed run's watermark."""
    is_completed = col("status") == "completed"
    last_run = _journal(warehouse).last(table, is_completed, RUN_NUMBER_COLUMN)
    if last_run is None or last_run.status != "completed":
        return Run(1, None)
    return Run(
        last_run.run_number + 1, last_run.mark_after, last_run.task_total_records
    )


@contextmanager
def recorded_run(
    warehouse: Warehouse, table: str, config: Mapping[str, object]
) -> Iterator[Run]:
    """Yield the table's next run and log it as completed or failed on exit."""
    run = next_run(warehouse, table)
    record = {
        RUN_NUMBER_COLUMN: run.number,
        "config_snapshot": json.dumps(config, ensure_ascii=False),
        "start_time": datetime.now(UTC).replace(tzinfo=None),
        "mark_before": run.mark,
    }
    try:
        yield run
    except Exception as error:
        _journal(warehouse).write(
            table, record | {"status": "failed", "error_message": str(error)}
        )
        raise
    _journal(warehouse).write(table, record | run.outcome() | {"status": "completed"})


def _journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse, RUN_LOG, RUN_LOG_SCHEMA)

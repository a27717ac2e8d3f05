"""Nightly job that computes the dashboard's six overview indicators."""

from datetime import datetime

from pyspark.sql import DataFrame

from clinimart.arguments import validate_snapshot_date
from clinimart.marts.overview import INDICATOR_NAMES, overview_indicators
from clinimart.marts.tables import OVERVIEW, SERVICE_SUMMARIES
from clinimart.sources.store import RowCountMismatchError, TableStore
from clinimart.sources.warehouse import Warehouse
from clinimart.sync.exporting import publish


def store_overview(warehouse: Warehouse, dt: str, run_time: datetime) -> DataFrame:
    """Compute indicators from the stored service summaries, write them and check the row count."""
    summaries_df = warehouse.scan(SERVICE_SUMMARIES, dt=validate_snapshot_date(dt))
    stored_df = warehouse.overwrite_partition(
        OVERVIEW, overview_indicators(summaries_df, run_time), dt
    )
    if (count := stored_df.count()) != len(INDICATOR_NAMES):
        raise RowCountMismatchError(f"{OVERVIEW} holds {count} indicators for {dt}")
    return stored_df


def run_overview_job(
    warehouse: Warehouse, serving_store: TableStore, dt: str, run_time: datetime
) -> DataFrame:
    """Write the indicators, then overwrite the serving table. Any failed step aborts the job."""
    stored_df = store_overview(warehouse, dt, run_time)
    publish(serving_store, OVERVIEW, stored_df)
    return stored_df

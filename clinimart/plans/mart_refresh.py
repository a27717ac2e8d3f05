"""Nightly full refresh of all twelve report marts for one snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from clinimart.arguments import validate_snapshot_date
from clinimart.marts.diseases import DISEASE
from clinimart.marts.snapshot import BASE_TABLES, Snapshot
from clinimart.marts.tables import OVERVIEW, REPORT_MARTS, store_mart, store_summaries
from clinimart.marts.trends import TREND_KEYS
from clinimart.operators.conforming import validate_schema
from clinimart.operators.totals import stack
from clinimart.plans.overview_job import store_overview
from clinimart.session import run_in_parallel, staged
from clinimart.sources.schemas import schema_of
from clinimart.sources.store import TableSource
from clinimart.sources.warehouse import Warehouse

STAFF_MEASURES = ("consultation_count", "interaction_sum", "interaction_count")
REFRESHED_MEASURES = (
    "interaction_sum",
    "interaction_count",
    "male_count",
    "female_count",
)


def load_validated_snapshot(
    source: TableSource, dt: str, has_duplicates: bool = True
) -> Snapshot:
    """Load the base tables as a snapshot, raising if any does not match its declared schema."""
    base_tables = {table: source.read(table) for table in BASE_TABLES}
    for table, df in base_tables.items():
        validate_schema(table, df.schema, schema_of(table))
    return Snapshot(base_tables.get, validate_snapshot_date(dt), has_duplicates)


def refresh_marts(
    source: TableSource,
    warehouse: Warehouse,
    dt: str,
    run_time: datetime,
    has_duplicates: bool = True,
) -> DataFrame:
    """Overwrite partition ``dt`` of every mart and return each mart's stored row count.

    The feed is read, deduplicated and aggregated once; the marts are then built in parallel.
    If the feed is known to have no duplicates, its raw rows do not need to be shuffled.
    Each write overwrites a whole partition, so the job is idempotent and safe to restart.
    """
    base_snapshot = load_validated_snapshot(source, dt, has_duplicates)
    snapshot = base_snapshot.shared(
        TREND_KEYS, (*DISEASE, "doctor_id"), measures=REFRESHED_MEASURES
    )
    snapshot.staff = staged(
        snapshot.staff.select(*base_snapshot.doctors.columns, *STAFF_MEASURES)
    )

    def refresh_mart(mart: str) -> DataFrame:
        if mart == OVERVIEW:
            store_summaries(warehouse, snapshot)
            stored_df = store_overview(warehouse, dt, run_time)
        else:
            stored_df = store_mart(warehouse, snapshot, mart)
        return stored_df.agg(
            lit(mart).alias("mart_name"), count("*").alias("row_count")
        )

    return stack(
        run_in_parallel(warehouse.spark, refresh_mart, [OVERVIEW, *REPORT_MARTS])
    )

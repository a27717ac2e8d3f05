"""Daily pipeline from source files to the published hospital ranking, reconciling row counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clinimart.arguments import validate_choice, validate_snapshot_date
from clinimart.collection.validation import (
    REJECT_REASON_COLUMN,
    get_validation_rules,
    quarantine_table_name,
)
from clinimart.functions.measures import zero_if_null
from clinimart.functions.text import first_matching_label
from clinimart.marts.snapshot import Snapshot
from clinimart.marts.tables import HOSPITAL_RANKING, store_mart
from clinimart.operators.copies import merge_duplicates
from clinimart.operators.totals import cross_join_summaries
from clinimart.session import enable_concurrent_writers
from clinimart.sources.deliveries import FILE_NAME_COLUMN, RAW_TEXT_COLUMN, Delivery
from clinimart.sources.journal import Journal, records
from clinimart.sources.store import RowCountMismatchError, TableSource, TableStore
from clinimart.sources.warehouse import Warehouse
from clinimart.sync.exporting import publish

STEPS = ("land", "quarantine", "detail", "mart", "publish")

LANDING_TABLE = "ods_consultations"
QUARANTINE_TABLE = quarantine_table_name(LANDING_TABLE)
DETAIL_TABLE = "dwd_consultations"
RUN_DT_COLUMN = "run_dt"


@dataclass(frozen=True)
class DailyRun:
    """Pipeline run for one day. ``register`` provides the ``doctors`` and ``hospitals`` tables."""

    feed: Delivery
    register: TableSource
    warehouse: Warehouse
    serving: TableStore
    dt: str

    def __post_init__(self) -> None:
        validate_snapshot_date(self.dt)

    def run(self, from_start: bool = False) -> DataFrame:
        """Run all remaining steps and return the stored row count for each stage.

        Nothing is published unless the counts reconcile. A completed day is rerun from the start.
        """
        self.prepare(from_start=from_start)
        counts = self._stored_counts()
        expected_landed = counts["rejected"] + counts["repeated"] + counts["detail"]
        expected_detail = counts["unassigned"] + counts["summarized"]
        if (counts["landed"], counts["detail"]) != (expected_landed, expected_detail):
            raise RowCountMismatchError(f"the rows of {self.dt} don't add up: {counts}")
        counts["served"] = publish(
            self.serving, HOSPITAL_RANKING, self._mart()
        ).inserted_rows
        self._journal.write(self.dt, {"step": "publish"})
        stage_counts = [
            {"stage": stage, "row_count": count} for stage, count in counts.items()
        ]
        return records(
            self.warehouse.spark, "stage string, row_count bigint", stage_counts
        )

    def prepare(self, until: str = "mart", from_start: bool = False) -> None:
        """Run the steps before publishing, resuming after the last completed step."""
        actions = {
            "land": self._land,
            "quarantine": self._quarantine,
            "detail": self._remove_copies,
            "mart": lambda: store_mart(
                self.warehouse, self._snapshot(), HOSPITAL_RANKING
            ),
        }
        last_entry = None if from_start else self._journal.last(self.dt, "created_at")
        start_index = (
            0
            if last_entry is None or last_entry.step == "publish"
            else STEPS.index(last_entry.step) + 1
        )
        for step in STEPS[
            start_index : STEPS.index(validate_choice("until", until, actions)) + 1
        ]:
            actions[step]()
            self._journal.write(self.dt, {"step": step})

    def _land(self) -> None:
        """Parse the source files once; later steps and restarts read only the landing table."""
        rules = {
            "unparsed": col(RAW_TEXT_COLUMN).isNotNull(),
            **get_validation_rules("bad_time"),
        }
        df = self.feed.read(self.warehouse.spark).withColumn(
            REJECT_REASON_COLUMN, first_matching_label(rules)
        )
        flagged_df = df.withColumn("is_valid", col(REJECT_REASON_COLUMN).isNull())
        enable_concurrent_writers(self.warehouse.spark)
        self.warehouse.overwrite_partition(
            LANDING_TABLE, flagged_df, self.dt, RUN_DT_COLUMN, then_by=["is_valid"]
        )

    def _quarantine(self) -> None:
        rejected_df = (
            self._stored(LANDING_TABLE).filter(~col("is_valid")).drop("is_valid")
        )
        self.warehouse.overwrite_partition(
            QUARANTINE_TABLE, rejected_df, self.dt, RUN_DT_COLUMN
        )

    def _remove_copies(self) -> None:
        def deduplicate_with_count(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

        def mark_unique(df: DataFrame) -> DataFrame:
            return df.withColumn("copies", lit(1).cast("long"))

        valid_df = (
            self._stored(LANDING_TABLE)
            .filter("is_valid")
            .drop("is_valid", REJECT_REASON_COLUMN, RAW_TEXT_COLUMN, FILE_NAME_COLUMN)
        )
        detail_df = merge_duplicates(
            valid_df, "consultation_id", deduplicate_with_count, mark_unique
        )
        self.warehouse.overwrite_partition(
            DETAIL_TABLE, detail_df, self.dt, RUN_DT_COLUMN
        )

    def _stored_counts(self) -> dict[str, int]:
        """Return the row counts to reconcile. Each is measured independently of the others."""
        snapshot = self._snapshot()
        row_count = F.count("*")
        assigned_doctors = snapshot.doctors.join(
            snapshot.hospitals, "hospital_id", "left_semi"
        )
        unassigned_volume = snapshot.volume("doctor_id").join(
            assigned_doctors, "doctor_id", "left_anti"
        )
        consultation_count = zero_if_null(F.sum("consultation_count"))
        duplicate_count = zero_if_null(F.sum(col("copies") - 1))
        counts = cross_join_summaries(
            self._stored(LANDING_TABLE).agg(row_count.alias("landed")),
            self._stored(QUARANTINE_TABLE).agg(row_count.alias("rejected")),
            self._stored(DETAIL_TABLE).agg(
                duplicate_count.alias("repeated"), row_count.alias("detail")
            ),
            unassigned_volume.agg(consultation_count.alias("unassigned")),
            self._mart().agg(
                consultation_count.alias("summarized"), row_count.alias("mart")
            ),
        )
        return counts.first().asDict()

    def _snapshot(self) -> Snapshot:
        def read_table(table: str) -> DataFrame:
            return (
                self._stored(DETAIL_TABLE)
                if table == "consultations"
                else self.register.read(table)
            )

        return Snapshot(read_table, self.dt, has_copies=False)

    def _stored(self, table: str) -> DataFrame:
        return (
            self.warehouse.read(table)
            .filter(col(RUN_DT_COLUMN) == self.dt)
            .drop(RUN_DT_COLUMN)
        )

    def _mart(self) -> DataFrame:
        return self.warehouse.scan(HOSPITAL_RANKING, dt=self.dt)

    @property
    def _journal(self) -> Journal:
        return Journal(self.warehouse, "daily_run_log", "step string")

"""Shared mart inputs: the consultation feed, a daily doctor snapshot and the hospitals.

Consultations are by far the largest table. They are pruned to the columns a mart needs and
shuffled once into bounded tasks that deduplicate and aggregate by key before any join. Partial
aggregation prevents skew from high-volume doctors and heavily duplicated consultations.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    raise_error,
)
from pyspark.sql.types import DecimalType

from clinimart.functions.conversions import parse_decimal, parse_boolean
from clinimart.functions.dates import parse_strict_date
from clinimart.functions.measures import zero_if_null, sum_columns
from clinimart.operators.copies import merge_duplicates
from clinimart.operators.snapshots import get_latest_dt
from clinimart.operators.totals import stack
from clinimart.session import checkpointed
from clinimart.sources.folder import load_table

BASE_TABLES = ("consultations", "doctors", "hospitals")
VISIT_MEASURES = (
    "interactions",
    "wait_minutes",
    "is_male",
    "is_female",
    "is_satisfied",
    "cents",
)
GRAIN_COLUMN = "grain"

Grain = Sequence[str]


def parse_visits(consultations: DataFrame) -> DataFrame:
    """Parse the feed's raw string columns into compact types before any shuffle."""
    return consultations.select(
        "consultation_id",
        "doctor_id",
        "patient_id",
        parse_strict_date("consultation_time").alias("consultation_date"),
        "consultation_method",
        "disease_category",
        "disease_name",
        "dt",
        "interactions",
        "wait_minutes",
        (col("gender") == "M").alias("is_male"),
        (col("gender") == "F").alias("is_female"),
        parse_boolean("is_satisfied").alias("is_satisfied"),
        (parse_decimal("treatment_cost", DecimalType(10, 2)) * 100)
        .cast("long")
        .alias("cents"),
    )


def deduplicate_visits(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per consultation with ``keys`` and measures; Spark prunes unused measures."""
    measures = [F.max(name).alias(name) for name in VISIT_MEASURES]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("consultation_id", *keys).agg(*measures)

    return merge_duplicates(visits, "consultation_id", deduplicate).drop(
        "consultation_id"
    )


def volume_aggregates() -> list[Column]:
    """Return additive visit aggregates that can be rolled up to any coarser grain."""
    return [
        count("*").alias("consultation_count"),
        F.sum("interactions").alias("interaction_sum"),
        count("interactions").alias("interaction_count"),
        F.sum("wait_minutes").alias("wait_sum"),
        count("wait_minutes").alias("wait_count"),
        count_if("is_male").alias("male_count"),
        count_if("is_female").alias("female_count"),
        count_if("is_satisfied").alias("satisfied_count"),
        count("is_satisfied").alias("rated_count"),
        F.sum("cents").alias("cents_sum"),
        count("cents").alias("costed_count"),
    ]


def aggregate_feed_volume(consultations: DataFrame, *keys: str) -> DataFrame:
    """Parse and deduplicate the raw feed, then compute :func:`volume_aggregates` by ``keys``."""
    return (
        deduplicate_visits(parse_visits(consultations), keys)
        .groupBy(*keys)
        .agg(*volume_aggregates())
    )


def aggregate_by_grain(
    visits: DataFrame, grains: Sequence[Grain], *aggregates: Column
) -> DataFrame:
    """Aggregate several grouping sets in one pass; ``grain`` is the index of each row's set."""
    keys = get_grain_keys(grains)
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(keys[::-1]) if key not in grain)
        for grain in grains
    ]
    grain_index = (
        array_position(lit(grouping_ids).cast("array<long>"), grouping_id()) - 1
    )
    return visits.groupingSets(list(map(list, grains)), *keys).agg(
        grain_index.alias(GRAIN_COLUMN), *aggregates
    )


def get_grain_keys(grains: Sequence[Grain]) -> list[str]:
    return list(dict.fromkeys(key for grain in grains for key in grain))


class Snapshot:
    """The base tables as of a snapshot date, each loaded lazily on first access.

    A blank ``dt`` selects the latest doctor snapshot. Set ``has_copies=False`` to skip
    deduplication when the feed is known to contain no duplicate consultations.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        dt: str | None = None,
        has_copies: bool = True,
    ) -> None:
        self._read_table = read_table
        self._given_dt = (dt or "").strip()
        self._has_copies = has_copies

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, dt: str | None = None) -> Self:
        return cls(partial(load_table, spark, data_dir), dt)

    @cached_property
    def dt(self) -> str | None:
        return self._given_dt or get_latest_dt(self._read_table("doctors"))

    @cached_property
    def visits(self) -> DataFrame:
        return parse_visits(self._read_table("consultations"))

    @cached_property
    def doctors(self) -> DataFrame:
        return self._read_table("doctors").filter(col("dt") == self.dt).drop("dt")

    @cached_property
    def hospitals(self) -> DataFrame:
        return self._read_table("hospitals")

    @cached_property
    def staff(self) -> DataFrame:
        """All doctors, left-joined to their consultation aggregates."""
        joined = self.doctors.join(self.volume("doctor_id"), "doctor_id", "left")
        return joined.withColumn(
            "consultation_count", zero_if_null("consultation_count")
        )

    def distinct_visits(self, *keys: str) -> DataFrame:
        if self._has_copies:
            return deduplicate_visits(self.visits, keys)
        return self.visits.select(*keys, *VISIT_MEASURES)

    def volume(self, *keys: str) -> DataFrame:
        """Compute :func:`volume_aggregates` grouped by ``keys``."""
        return self.distinct_visits(*keys).groupBy(*keys).agg(*volume_aggregates())

    def volumes(self, *grains: Grain) -> DataFrame:
        """Compute :meth:`volume` for several grouping sets, indexed by the ``grain`` column."""
        return aggregate_by_grain(
            self.distinct_visits(*get_grain_keys(grains)), grains, *volume_aggregates()
        )

    def shared(self, *grains: Grain, measures: Sequence[str] = ()) -> "Snapshot":
        """Pre-aggregate the feed per doctor and per grain in one scan, for reuse across marts.

        Only the count and the requested ``measures`` from :func:`volume_aggregates` are computed.
        """
        return _SharedSnapshot(
            self, [("doctor_id",), *grains], ["consultation_count", *measures]
        )


class _SharedSnapshot(Snapshot):
    """A snapshot that reads the first checkpointed grain covering the keys, or else the feed."""

    def __init__(
        self, snapshot: Snapshot, grains: list[Grain], measures: list[str]
    ) -> None:
        super().__init__(snapshot._read_table, snapshot.dt, snapshot._has_copies)
        self._grains, self._measures = grains, measures
        totals = snapshot.volumes(*grains)
        stored_columns = [GRAIN_COLUMN, *get_grain_keys(grains), *measures]
        self._totals = checkpointed(totals.select(stored_columns))
        # Omitted measures raise only when evaluated, so a mart may reference them in unused columns.
        self._left_out = {
            name: raise_error(f"{name} wasn't among the shared measures").cast("long")
            for name in totals.drop(*stored_columns).columns
        }

    def volume(self, *keys: str) -> DataFrame:
        for grain_index, grain in enumerate(self._grains):
            if set(keys) <= set(grain):
                totals = self._totals.filter(col(GRAIN_COLUMN) == grain_index).select(
                    *keys, *self._measures
                )
                if set(keys) < set(grain):
                    totals = totals.groupBy(*keys).agg(*sum_columns(*self._measures))
                return totals.withColumns(self._left_out)
        return super().volume(*keys)

    def volumes(self, *grains: Grain) -> DataFrame:
        return stack(
            self.volume(*grain).withColumn(GRAIN_COLUMN, lit(i))
            for i, grain in enumerate(grains)
        )
